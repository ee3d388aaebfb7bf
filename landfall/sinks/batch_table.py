"""An append-only table with exactly-once writes per batch ID."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from landfall.errors import SchemaConflictError
from landfall.schema.model import INGEST_BATCH, holds
from landfall.session import limit_listing_parallelism
from landfall.sinks import tables
from landfall.storage import StoragePath, escape_glob


class StagedBatches:
    """A staging area for several batches, written by one job and not visible to table readers."""

    def __init__(self, spark: SparkSession, folder: StoragePath, table_format: str):
        self._spark = spark
        self._folder = folder
        self._format = table_format
        self.schema = StructType()
        self.n_rows: dict[int, int] = {}

    def write(self, df: DataFrame) -> None:
        """Overwrite the staging area with ``df``, partitioned by ``ingest_batch``."""
        df.write.save(str(self._folder), self._format, "overwrite", INGEST_BATCH)
        self.schema = df.drop(INGEST_BATCH).schema
        self.n_rows = dict(self.read().groupBy(INGEST_BATCH).count().collect())

    def read(self) -> DataFrame:
        """Read the staged rows not yet moved into the table, including their ``ingest_batch``."""
        schema = StructType([*self.schema, StructField(INGEST_BATCH, LongType())])
        with limit_listing_parallelism(self._spark):
            return self._spark.read.load(
                escape_glob(str(self._folder)), self._format, schema
            )

    def batch(self, batch_id: int) -> "StagedBatch":
        folder = self._folder.child(f"{INGEST_BATCH}={batch_id}")
        n_rows = self.n_rows.get(batch_id, 0)
        return StagedBatch(self._spark, folder, self._format, self.schema, n_rows)


@dataclass(frozen=True)
class StagedBatch:
    """A single batch in ``StagedBatches``. Its folder does not exist if the batch is empty."""

    spark: SparkSession
    folder: StoragePath
    table_format: str
    schema: StructType
    n_rows: int

    def read(self) -> DataFrame:
        paths = [escape_glob(str(self.folder))] if self.n_rows else []
        return self.spark.read.load(paths, self.table_format, self.schema)


class BatchTable:
    """A table with one partition per batch, whose schema evolves as batches add columns.

    Writes are idempotent: rewriting a batch overwrites its partition, so a retry after a crash
    creates no duplicates. Readers see a new batch only once it is published. The table is external
    and can be re-registered from its folder if its catalog entry is lost.
    """

    def __init__(self, spark: SparkSession, name: str, table_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self._format = table_format.lower()
        self._registered: StructType | None = None
        self._find_folder: Callable[[], str] | None = None

    @property
    def location(self) -> str:
        """The table location, resolved on every access because compaction changes it."""
        if self._find_folder:
            return self._find_folder()
        return tables.get_table_location(self.spark, self.name)

    def exists(self) -> bool:
        return tables.reattach_table(self.spark, self.name)

    def has_rows(self) -> bool:
        return self.exists() and not self.read().isEmpty()

    def read(self) -> DataFrame:
        return tables.read_table(self.spark, self.name)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col(INGEST_BATCH) == batch_id)

    @contextmanager
    def staging(self) -> Iterator[StagedBatches]:
        """Yield a staging area for many batches, each of which can be appended without a job."""
        # Avoid describing the table on every append, which would roughly double its cost.
        self._find_folder = tables.make_location_resolver(self.spark, self.name)
        try:
            with StoragePath(self.spark, self.location).scratch_folder() as scratch:
                yield StagedBatches(self.spark, scratch.child("batches"), self._format)
        finally:
            self._find_folder = None

    def append(self, batch: DataFrame | StagedBatch, batch_id: int) -> None:
        """Write and publish a batch. Any columns it adds are null for existing rows."""
        self.register(batch.schema)
        self.write(batch, batch_id)
        self.publish(batch_id)

    def write(self, batch: DataFrame | StagedBatch, batch_id: int) -> None:
        """Write a batch's files, overwriting any previous attempt."""
        folder = f"{self.location}/{INGEST_BATCH}={batch_id}"
        if not isinstance(batch, StagedBatch):
            batch.write.save(folder, self._format, "overwrite")
        elif (target := batch.folder.child(folder)).exists():
            batch.read().write.save(folder, self._format, "overwrite")
        elif batch.n_rows:
            batch.folder.move_to(target)

    def publish(self, batch_id: int) -> None:
        """Add a written batch's partition to the catalog, making it visible to readers."""
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({INGEST_BATCH} = {batch_id})"
        )

    def register(self, schema: StructType) -> None:
        """Create the table, or evolve its schema to accept rows of ``schema``."""
        if not self.exists():
            table_schema = StructType([*schema, StructField(INGEST_BATCH, LongType())])
            definition = tables.TableDefinition(
                table_schema, self.location, self._format, INGEST_BATCH
            )
            tables.create_table(self.spark, self.name, definition)
        elif schema != self._registered:
            self._widen(schema.toNullable())
        self._registered = schema

    def _widen(self, schema: StructType) -> None:
        definition = tables.get_table_definition(self.spark, self.name)
        if (definition.table_format, definition.partition) != (
            self._format,
            INGEST_BATCH,
        ):
            raise SchemaConflictError(
                f"{self.name} is not a table of {self._format} batches."
            )

        existing_fields = {
            f.name.lower(): f for f in definition.schema if f.name != INGEST_BATCH
        }
        merged_fields = dict(existing_fields)
        for field in schema:
            existing = existing_fields.get(field.name.lower())
            if existing and holds(existing.dataType, field.dataType):
                continue
            if existing and not holds(field.dataType, existing.dataType):
                raise SchemaConflictError(
                    f"Column {field.name} of {self.name} is {existing.dataType.simpleString()}, "
                    f"not {field.dataType.simpleString()}."
                )
            merged_fields[field.name.lower()] = field

        if merged_fields != existing_fields:
            tables.evolve_table_schema(
                self.spark, self.name, StructType(list(merged_fields.values()))
            )
