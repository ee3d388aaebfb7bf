"""Incremental, exactly-once loading of a landing folder into a bronze table."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import (
    MissingCheckpointError,
    RowCountMismatchError,
    SchemaConflictError,
)
from landfall.functions.lineage import ALL_LINEAGE_COLUMNS
from landfall.schema.evolution import evolve_schema, evolve_schema_from_stats
from landfall.schema.inference import collect_name_stats, format_path
from landfall.schema.model import INGEST_BATCH, RESCUED_LINE, FileSchema, ReadOptions
from landfall.schema.projection import Projection, WriteResult
from landfall.schema.store import SchemaStore
from landfall.session import checkpointed
from landfall.sinks.batch_table import BatchTable, StagedBatches
from landfall.sources.files import FileContents
from landfall.sources.listing import detect_format
from landfall.sources.records import RawRecords, read_records
from landfall.storage import StoragePath
from landfall.streaming.folders import (
    DEFAULT_FILES_PER_BATCH,
    FileBatch,
    FileHandler,
    FolderWatcher,
    PollingWatcher,
)

logger = logging.getLogger(__name__)

BRONZE_READ_OPTIONS = ReadOptions(
    infer_types=True, clean_names=True, lineage=ALL_LINEAGE_COLUMNS
)

# Temporary column for a row's source path. The name is reserved, so no data column can collide.
_PATH_COLUMN = RESCUED_LINE


@dataclass(frozen=True)
class LoadedBatch:
    id: int
    n_files: int
    n_rows: int


BatchCallback = Callable[[LoadedBatch], None]
StagedCallback = Callable[[DataFrame], AbstractContextManager[BatchCallback]]


class FolderIngest:
    """Loads each CSV or JSON Lines file in a folder exactly once, without a predefined schema.

    ``state_dir`` stores the progress and the schema, and is all that is needed to resume. Each
    ingest has exclusive ownership of one table and one ``state_dir``.

    A batch is normally read once: it is written with the stored schema while Spark checks for
    unknown columns. Only if there are any is the schema evolved and the batch rewritten, before it
    becomes visible to readers. Types are inferred over all pending files, so they do not depend on
    batch boundaries.

    Running one job per small batch would underutilize the cluster, so a group of small batches is
    staged in a single job and then published to the table one batch at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        state_dir: str,
        options: ReadOptions = BRONZE_READ_OPTIONS,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(StoragePath(spark, folder))
        self.table = BatchTable(spark, table, table_format)
        self.schemas = SchemaStore(spark, f"{state_dir}/schema")
        self._progress = f"{state_dir}/progress"
        self._options = options
        self._max_files_per_batch = max_files_per_batch
        self._stored: FileSchema | None = None
        self._projection: Projection | None = None

    def run(
        self,
        on_batch: BatchCallback | None = None,
        on_staged: StagedCallback | None = None,
    ) -> list[LoadedBatch]:
        """Load all pending files, then stop. The table exists afterwards, even if empty.

        ``on_batch`` is called after a batch is published but before its progress is committed. If
        it raises, the run fails and the next run retries that batch.

        ``on_staged`` lets downstream steps share jobs across batches too. It receives the rows of a
        staged group, including ``ingest_batch``, and returns a context manager that yields the
        callback to use instead of ``on_batch`` for that group.
        """
        watcher, schema = self._resume()
        loaded: list[LoadedBatch] = []

        @contextmanager
        def prepare_group(batches: Sequence[FileBatch]) -> Iterator[FileHandler]:
            def load_batch(batch: FileBatch) -> None:
                loaded.append(append_batch(batch))
                if callback:
                    callback(loaded[-1])

            with self._prepared(watcher, schema, batches) as (append_batch, staged):
                use_staged = on_staged and staged
                with (
                    on_staged(staged.read()) if use_staged else nullcontext(on_batch)
                ) as callback:
                    yield load_batch

        watcher.drain_groups(prepare_group)
        self.table.register((self._stored or schema).struct_type())
        return loaded

    def start(self, interval_seconds: float = 10.0) -> PollingWatcher:
        """Load files continuously as they arrive, until the returned watcher is stopped."""
        watcher, schema = self._resume()
        self.table.register(schema.struct_type())

        @contextmanager
        def prepare_group(batches: Sequence[FileBatch]) -> Iterator[FileHandler]:
            with self._prepared(watcher, schema, batches) as (append_batch, _):
                yield append_batch

        return PollingWatcher(watcher, prepare_group, interval_seconds)

    def read(self) -> DataFrame:
        return self.table.read()

    def schema(self) -> FileSchema:
        """Return the stored schema or, before the first batch, the schema built from hints."""
        return self.schemas.latest() or self._declared(None)

    def _declared(self, stored_schema: FileSchema | None) -> FileSchema:
        file_format = self._options.file_format or (
            stored_schema.file_format
            if stored_schema
            else detect_format(self.spark, self.folder)
        )
        return FileSchema.declared(self._options, file_format)

    def _resume(self) -> tuple[FolderWatcher, FileSchema]:
        """Validate the stored state against the table and the options, and resume from it."""
        self._stored = self.schemas.latest()
        schema = self._declared(self._stored)
        watcher = FolderWatcher(
            self.spark,
            self.folder,
            schema.file_format,
            self._progress,
            self._max_files_per_batch,
        )
        next_batch_id = watcher.batches_started()
        if next_batch_id == 0 and self.table.has_rows():
            raise MissingCheckpointError(self.table.name)
        if self._stored:
            if replace(schema, columns=()) != replace(self._stored, columns=()):
                raise SchemaConflictError(
                    f"Format, name rules and lineage of {self.table.name} cannot change."
                )
            schema = self._stored.hinted(self._options.hints, next_batch_id)
            self._remember(schema)
            self.table.register(schema.struct_type())
        return watcher, schema

    @contextmanager
    def _prepared(
        self,
        watcher: FolderWatcher,
        declared_schema: FileSchema,
        batches: Sequence[FileBatch],
    ) -> Iterator[tuple[Callable[[FileBatch], LoadedBatch], StagedBatches | None]]:
        """Write batches without publishing them. Yield an append function and any staged data."""
        batches = [self._admit(watcher, batch) for batch in batches]
        if len(batches) == 1:
            sink = partial(self.table.write, batch_id=batches[0].id)
            n_rows = self._convert(watcher, declared_schema, batches, sink)
            yield lambda _: self._publish(batches[0], n_rows), None
            return

        batch_by_id = {batch.id: batch for batch in batches}
        lookup = _build_batch_lookup(batches)
        with self.table.staging() as staged:

            def stage_rows(df: DataFrame) -> None:
                staged.write(df.join(lookup, _PATH_COLUMN, "left").drop(_PATH_COLUMN))

            def append_batch(batch: FileBatch) -> LoadedBatch:
                files = staged.batch(batch.id)
                self.table.write(files, batch.id)
                return self._publish(batch_by_id[batch.id], files.n_rows)

            path_col = F.col("source_file").alias(_PATH_COLUMN)
            n_rows = self._convert(
                watcher, declared_schema, batches, stage_rows, path_col
            )
            if n_rows != sum(
                staged.n_rows.get(batch_id, 0) for batch_id in batch_by_id
            ):
                raise RowCountMismatchError(
                    f"Not all of {n_rows} rows were staged in a batch."
                )
            yield append_batch, staged

    def _convert(
        self,
        watcher: FolderWatcher,
        declared_schema: FileSchema,
        batches: Sequence[FileBatch],
        sink: Callable[[DataFrame], None],
        *leading_cols: Column,
    ) -> int:
        """Write the batches to ``sink``, evolving the schema if needed. Return the row count."""
        schema = self._stored or declared_schema
        infer_types = self._options.infer_types
        records = self._records(_get_file_contents(batches), schema)
        result = (
            self._write(records, schema, sink, *leading_cols) if self._stored else None
        )
        if (
            not result
            or result.has_new_names
            or (result.has_new_struct_fields and infer_types)
        ):
            schema = self._evolve(watcher, batches, records, schema)
            result = self._write(records, schema, sink, *leading_cols)
        if result.has_new_names:
            logger.warning(
                "Rescuing names that get no column, from batch %d on.", batches[0].id
            )
            sink(
                Projection(schema, records, rescue_unknown=True).rows(
                    records, *leading_cols
                )
            )
        return result.n_rows

    def _evolve(
        self,
        watcher: FolderWatcher,
        batches: Sequence[FileBatch],
        records: RawRecords,
        schema: FileSchema,
    ) -> FileSchema:
        """Evolve and save the schema at each batch that introduces new fields."""
        batch = batches[0]
        infer_types = self._options.infer_types
        if len(batches) > 1 and (self._stored or not infer_types):
            self._remember(schema)
            lookup = _build_batch_lookup(batches).withColumnRenamed(
                _PATH_COLUMN, "source_file"
            )
            name_stats = checkpointed(
                collect_name_stats(records, schema.match).join(lookup, "source_file")
            )
            if not infer_types:
                return self._add_names(name_stats)
            first_changed_id = self._next_with_news(name_stats, -1)
            batch = next((b for b in batches if b.id == first_changed_id), batch)

        # Type inference scans the whole backlog, so later batches have no fields left to add.
        chunks = watcher.backlog(batch) if infer_types else [batch.contents]
        read_chunk = partial(self._records, schema=schema)
        self._remember(
            evolve_schema(schema, map(read_chunk, chunks), self._options, batch.id)
        )
        return self._stored

    def _add_names(self, name_stats: DataFrame) -> FileSchema:
        """Add string columns batch by batch from ``name_stats``, without rereading any files."""
        batch_id = -1
        while (batch_id := self._next_with_news(name_stats, batch_id)) is not None:
            stats = name_stats.where(F.col(INGEST_BATCH) == batch_id)
            self._remember(
                evolve_schema_from_stats(self._stored, stats, self._options, batch_id)
            )
        return self._stored

    def _next_with_news(self, name_stats: DataFrame, after_batch_id: int) -> int | None:
        is_new = (F.col(INGEST_BATCH) > after_batch_id) & ~format_path().isin(
            self._stored.keys
        )
        return name_stats.where(is_new).agg(F.min(INGEST_BATCH)).first()[0]

    def _publish(self, batch: FileBatch, n_rows: int) -> LoadedBatch:
        self.table.register(self._stored.struct_type())
        self.table.publish(batch.id)
        loaded = LoadedBatch(batch.id, len(batch.entries), n_rows)
        logger.info("Loaded into %s: %s", self.table.name, loaded)
        return loaded

    def _admit(self, watcher: FolderWatcher, batch: FileBatch) -> FileBatch:
        """Return the batch to load. Subclasses can override this to filter out files."""
        return batch

    def _write(
        self,
        records: RawRecords,
        schema: FileSchema,
        sink: Callable[[DataFrame], None],
        *leading_cols: Column,
    ) -> WriteResult:
        if self._projection is None or self._projection.schema != schema:
            self._projection = Projection(schema, records)
        return self._projection.write(records, sink, *leading_cols)

    def _records(self, files: FileContents, schema: FileSchema) -> RawRecords:
        return read_records(files, schema.file_format, self._options.keep_empty_text)

    def _remember(self, schema: FileSchema) -> None:
        if schema != self._stored:
            self.schemas.add(schema)
            self._stored = schema


def _get_file_contents(batches: Sequence[FileBatch]) -> FileContents:
    if len(batches) == 1:
        return batches[0].contents
    entries = [entry for batch in batches for entry in batch.entries]
    return FileContents.of_entries(batches[0].spark, entries)


def _build_batch_lookup(batches: Sequence[FileBatch]) -> DataFrame:
    """Map each file path in a group to its ``ingest_batch``. Small enough to broadcast."""
    rows = [
        {_PATH_COLUMN: e.path, INGEST_BATCH: batch.id}
        for batch in batches
        for e in batch.entries
    ]
    schema = pa.schema({_PATH_COLUMN: pa.string(), INGEST_BATCH: pa.int64()})
    return F.broadcast(
        batches[0].spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    )
