"""Bronze and silver tables for CSV deliveries, with support for retracting bad files."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.deliveries import (
    CSV_DELIVERY_OPTIONS,
    READING_KEY,
    PRECEDENCE_COLUMNS,
    get_latest_readings,
    get_readings_with_arrival_time,
)
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.operators.joins import broadcast_if_small
from landfall.schema.model import INGEST_BATCH
from landfall.session import checkpointed
from landfall.sinks.merge_table import MergeTable, latest_row_aggregates
from landfall.sinks.tables import Lake, get_partition_values, update_rows
from landfall.streaming.folders import FileBatch, FolderWatcher
from landfall.streaming.ingest import FolderIngest


class RetractableDeliveries(FolderIngest):
    """Folder ingest that maintains the latest reading per entity and year in ``silver``.

    ``withdrawn`` records each retracted ``file_path`` and its bronze row count, ``n_removed``.
    ``arrivals`` maps each ``file_path`` to its ``arrived_at`` time. All these paths are relative.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lake: Lake,
        state_dir: str,
        arrivals: DataFrame,
    ):
        super().__init__(
            spark, folder, lake.bronze("deliveries"), state_dir, CSV_DELIVERY_OPTIONS
        )
        self.silver = MergeTable(
            spark,
            lake.silver("emissions"),
            READING_KEY,
            latest_row_aggregates(*PRECEDENCE_COLUMNS),
            "emissions IS NOT NULL",
        )
        self.withdrawn = MergeTable(
            spark,
            lake.bronze("withdrawn"),
            ["file_path"],
            {"n_removed": "max(n_removed)"},
        )
        self._arrivals = arrivals

    def load(self) -> None:
        """Load new files into bronze, then merge all pending batches into silver.

        Each merge reads silver and the arrivals, so the whole backlog is merged at once. Silver
        records the last merged batch ID, and the next call resumes from it after a crash.
        """
        self.run()
        pending = self.read().where(F.col(INGEST_BATCH) > self.silver.last_run())
        last_batch_id = pending.agg(F.max(INGEST_BATCH)).first()[0]
        if last_batch_id is not None or not self.silver.exists():
            self._enter(pending, last_batch_id)

    def withdraw(self, files: DataFrame) -> None:
        """Retract the given files (``file_path``) from bronze and silver.

        The files stay in the folder but are excluded from future loads, even if they have not been
        ingested yet. Every step is idempotent, so the call is safe to retry after a crash.
        """
        paths = files.select("file_path", self._full_path().alias(SOURCE_FILENAME))
        files = checkpointed(paths.distinct())
        row_counts = self.read().groupBy(SOURCE_FILENAME, INGEST_BATCH).count()
        row_counts = checkpointed(row_counts.join(files, SOURCE_FILENAME, "full"))
        self._record(row_counts.where(F.isnotnull("file_path")))
        self._remove(files, row_counts.where(F.isnotnull(INGEST_BATCH)))
        self._fall_back(files)

    def _admit(self, watcher: FolderWatcher, batch: FileBatch) -> FileBatch:
        if not self.withdrawn.exists():
            return batch
        paths = self.withdrawn.read().select(self._full_path().alias("path"))
        paths_in_batch = paths.where(
            F.col("path").isin([entry.path for entry in batch.entries])
        )
        excluded_paths = {row.path for row in paths_in_batch.collect()}
        return replace(
            batch, entries=[e for e in batch.entries if e.path not in excluded_paths]
        )

    def _enter(self, records: DataFrame, last_batch_id: int | None) -> None:
        readings = get_readings_with_arrival_time(records, self.folder, self._arrivals)
        if self.silver.exists():
            readings = readings.unionByName(
                self.silver.read_matching(readings.select(READING_KEY))
            )
        self.silver.merge(get_latest_readings(readings), last_batch_id)

    def _record(self, files: DataFrame) -> None:
        if self.withdrawn.exists():
            files = files.join(self.withdrawn.read(), "file_path", "left_anti")
        self.withdrawn.merge(
            files.withColumn("n_removed", F.coalesce("count", F.lit(0)))
        )

    def _remove(self, files: DataFrame, row_counts: DataFrame) -> None:
        """Rewrite affected bronze batches without the files, truncating any with no other files."""
        is_withdrawn = F.isnotnull("file_path")
        batches = row_counts.groupBy(INGEST_BATCH).agg(
            F.bool_or(is_withdrawn).alias("touched"),
            F.bool_and(is_withdrawn).alias("emptied"),
        )
        paths = broadcast_if_small(files.select(SOURCE_FILENAME))
        update_rows(
            self.table.name,
            batches.where("touched AND NOT emptied"),
            lambda df: df.join(paths, SOURCE_FILENAME, "left_anti"),
        )
        for batch_id in get_partition_values(batches.where("emptied"), INGEST_BATCH):
            self.table.append(self.read().drop(INGEST_BATCH).limit(0), batch_id)

    def _fall_back(self, files: DataFrame) -> None:
        """Revert each affected key to its latest remaining reading, or soft-delete it if none."""
        affected_keys = checkpointed(
            self.silver.read().join(files, "file_path", "left_semi").select(READING_KEY)
        )
        records = self.read().join(
            broadcast_if_small(affected_keys), READING_KEY, "left_semi"
        )
        remaining = get_latest_readings(
            get_readings_with_arrival_time(records, self.folder, self._arrivals)
        )
        self.silver.merge(affected_keys.join(remaining, READING_KEY, "left"))

    def _full_path(self) -> Column:
        return F.concat(F.lit(f"{self.folder}/"), "file_path")
