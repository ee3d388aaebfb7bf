"""Input loading and isolated temporary workspaces for plans."""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.paths import relative_path
from landfall.schema.model import ReadOptions
from landfall.session import new_temp_folder
from landfall.sinks.tables import Lake, overwrite_table
from landfall.sources.archive import restore_files
from landfall.streaming.folders import DEFAULT_FILES_PER_BATCH
from landfall.streaming.ingest import FolderIngest, LoadedBatch
from landfall.streaming.replay import split_by_time

# Incremental plans run once at each of these cutoffs, and once more after all data has arrived.
EARLY_RUN, LATE_RUN = "2025-03-10", "2025-03-20"
RUN_TIMES = (EARLY_RUN, LATE_RUN)
SMALL_BATCH_FILES = 50
FOCUS_ENTITY = "Poland"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def interrupt(batch: LoadedBatch) -> None:
    """Simulate a job crash. Used as a batch callback to exercise failure recovery."""
    raise InterruptedError(
        f"Recovery drill: stopping before batch {batch.id} is recorded."
    )


class Workspace:
    """An isolated landing folder, state folders and medallion schemas for a single plan run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._root = new_temp_folder(spark, "plan")
        self.landing = self.path("landing")

    @cached_property
    def lake(self) -> Lake:
        return Lake.create(
            self._spark, f"landfall_{uuid.uuid4().hex[:12]}", self.path("tables")
        )

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def load(self, name: str) -> DataFrame:
        return load(self._spark, self._data_dir, name)

    def store(self, name: str) -> str:
        """Copy an input into a bronze table, and return the table's qualified name."""
        table_name = self.lake.bronze(name)
        overwrite_table(self.load(name), table_name)
        return table_name

    def land(self, archive: str, folder: str | None = None) -> str:
        """Extract an archive to ``folder`` (default: the landing folder) and return that path."""
        restore_files(self.load(archive), folder or self.landing)
        return folder or self.landing

    def land_over_time(
        self, archive: str, cutoffs: Sequence[str] = RUN_TIMES
    ) -> Iterator[int]:
        """Extract an archive in batches, yielding the run number at each cutoff and at the end."""
        batches = split_by_time(self.load(archive), "arrived_at", cutoffs)
        for run_number, files_df in enumerate(batches, start=1):
            restore_files(files_df, self.landing)
            yield run_number

    def ingest(
        self,
        options: ReadOptions,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
        folder: str = "landing",
    ) -> FolderIngest:
        """Create a checkpointed ingest from a workspace folder to the bronze table of that name."""
        table_name = self.lake.bronze(folder)
        state_dir = self.path(f"state/{folder}")
        return FolderIngest(
            self._spark,
            self.path(folder),
            table_name,
            state_dir,
            options,
            max_files_per_batch,
        )

    def file_path(self, path_col: str = SOURCE_FILENAME) -> Column:
        """Convert a column of absolute paths to paths relative to the landing folder."""
        return relative_path(F.col(path_col), self.landing).alias("file_path")
