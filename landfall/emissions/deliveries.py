"""Curate the emissions data that agencies deliver as CSV and JSON files.

A *reading* is a delivered record with an entity, an integer year and a numeric value. Deliveries
are ordered using ``arrivals``, which maps each relative ``file_path`` to its ``arrived_at`` time
and comes from a delivery log or from ``landfall.sources.listing.list_files``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.panel import FIRST_REPORT_YEAR, yearly
from landfall.functions.expressions import column
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch, clean_name
from landfall.functions.paths import relative_path
from landfall.operators.joins import skew_join
from landfall.session import checkpointed
from landfall.sinks.merge_table import MergeTable, max_row_aggregates, sum_aggregates
from landfall.sinks.tables import Lake, overwrite_table
from landfall.sources.files import FileContents
from landfall.sources.readers import read_hinted
from landfall.streaming.folders import DEFAULT_FILES_PER_BATCH, FileBatch, FolderWatcher
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, FolderIngest
from landfall.streaming.runner import validate_checkpoint_progress

SOURCE_MEASURE_COLUMN = "CO₂ emissions (t/person)"

_DELIVERY_READ_OPTIONS = replace(
    BRONZE_READ_OPTIONS,
    hints=f"Entity string, Year bigint, `{SOURCE_MEASURE_COLUMN}` double",
    match=NameMatch.IGNORE_CASE,
)
CSV_DELIVERY_OPTIONS = replace(_DELIVERY_READ_OPTIONS, file_format="csv")
READING_KEY = ["entity", "year"]
# Deduplication order: for each entity and year, the reading that sorts last by these columns wins.
PRECEDENCE_COLUMNS = ["arrived_at", "file_path", "emissions"]


@dataclass(frozen=True, eq=False)
class DeliveryFolder:
    name: str
    path: str
    file_format: str
    arrivals: DataFrame


def build_layers(
    spark: SparkSession,
    folders: Sequence[DeliveryFolder],
    lake: Lake,
    state_dir: str,
    start_year: int = FIRST_REPORT_YEAR,
) -> DataFrame:
    """Load new files into bronze, rebuild silver and gold from it, and return gold.

    Silver holds the latest reading per entity and year; gold holds one summary row per entity.
    """
    readings = []
    for folder in folders:
        options = replace(_DELIVERY_READ_OPTIONS, file_format=folder.file_format)
        bronze = FolderIngest(
            spark,
            folder.path,
            lake.bronze(folder.name),
            f"{state_dir}/{folder.name}",
            options,
        )
        bronze.run()
        readings.append(
            get_readings_with_arrival_time(
                bronze.read(), bronze.folder, folder.arrivals
            )
        )

    latest_readings = get_latest_readings(reduce(DataFrame.unionByName, readings))
    silver = overwrite_table(latest_readings, lake.silver("emissions"))
    summary = (
        silver.where(F.col("year") >= start_year)
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("emissions").alias("avg_emissions"),
            F.max("emissions").alias("max_emissions"),
        )
    )
    return overwrite_table(summary, lake.gold("emissions_by_entity"))


class SilverEmissions:
    """Table of the latest emissions per entity and year, upserted from CSV deliveries."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        aggregates = max_row_aggregates(*PRECEDENCE_COLUMNS) | {
            "starting_emissions": "max(starting_emissions)"
        }
        self._table = MergeTable(spark, table, READING_KEY, aggregates)

    def seed(self, panel: DataFrame) -> None:
        """Load a snapshot as the initial values, which any delivered reading overrides."""
        self._table.merge(
            yearly(panel, F.max).withColumns(
                {
                    "arrived_at": F.lit(None).cast("timestamp_ntz"),
                    "file_path": F.lit(None).cast("string"),
                    "starting_emissions": F.col("emissions"),
                }
            )
        )

    def merge_new_files(
        self, folder: str, checkpoint_dir: str, arrivals: DataFrame
    ) -> None:
        """Upsert readings from files that have not been processed yet."""
        watcher = FolderWatcher(self._spark, folder, "csv", checkpoint_dir)

        def upsert_batch(batch: FileBatch) -> None:
            records = read_hinted(batch.contents, CSV_DELIVERY_OPTIONS)
            readings = get_readings_with_arrival_time(records, watcher.root, arrivals)
            self._table.merge(
                readings.withColumn("starting_emissions", F.lit(None).cast("double"))
            )

        watcher.drain(upsert_batch)

    def read(self) -> DataFrame:
        """Return the table with an ``action`` column comparing each value to its initial value."""
        action = (
            F.when(F.isnull("starting_emissions"), "inserted")
            .when(F.col("emissions") != F.col("starting_emissions"), "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *READING_KEY, "emissions", "file_path", action.alias("action")
        )


class EntityAverages:
    """Table of running aggregates per entity that counts each CSV delivery exactly once."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        aggregates = sum_aggregates("n_readings", "sum_emissions") | {
            "avg_emissions": "sum(sum_emissions) / sum(n_readings)",
            "max_emissions": "max(max_emissions)",
        }
        self._table = MergeTable(spark, table, ["entity"], aggregates)

    def add_new_files(
        self,
        folder: str,
        checkpoint_dir: str,
        start_year: int = FIRST_REPORT_YEAR,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ) -> None:
        watcher = FolderWatcher(
            self._spark, folder, "csv", checkpoint_dir, max_files_per_batch
        )
        validate_checkpoint_progress(
            self._spark, self._table.name, watcher.batches_started()
        )
        watcher.drain(lambda batch: self._add(batch.contents, batch.id, start_year))
        if not self._table.exists():
            self._add(FileContents.of_entries(self._spark, []), 0, start_year)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "entity", "n_readings", "avg_emissions", "max_emissions"
        )

    def _add(self, files: FileContents, batch_id: int, start_year: int) -> None:
        records = _standardize_columns(read_hinted(files, CSV_DELIVERY_OPTIONS))
        readings = records.where(
            (F.col("year") >= start_year) & F.isnotnull("emissions")
        ).select(
            "entity",
            F.lit(1).alias("n_readings"),
            F.col("emissions").alias("sum_emissions"),
            F.col("emissions").alias("max_emissions"),
        )
        self._table.merge(readings, batch_id)


def get_readings_with_arrival_time(
    records: DataFrame, root: str, arrivals: DataFrame
) -> DataFrame:
    """Return the maximum reading per file, entity and year, with the file's arrival time."""
    file_path = relative_path(F.col(SOURCE_FILENAME), root).alias("file_path")
    readings = checkpointed(
        _standardize_columns(records)
        .where((F.col("entity") != "") & F.isnotnull("year") & F.isnotnull("emissions"))
        .groupBy(file_path, *READING_KEY)
        .agg(F.max("emissions").alias("emissions"))
    )
    return skew_join(
        readings, arrivals.select("file_path", "arrived_at"), ["file_path"], "left"
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate ``get_readings_with_arrival_time`` output to the latest per entity and year."""
    latest = readings.groupBy(*READING_KEY).agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("current")
    )
    return latest.select(*READING_KEY, "current.*")


def _standardize_columns(records: DataFrame) -> DataFrame:
    return records.select(
        SOURCE_FILENAME, "Entity", "Year", column(clean_name(SOURCE_MEASURE_COLUMN))
    ).toDF(SOURCE_FILENAME, "entity", "year", "emissions")
