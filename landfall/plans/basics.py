"""Standalone plans for the individual steps used by the larger plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions import reports, snapshots
from landfall.emissions.panel import (
    FIRST_REPORT_YEAR,
    MEASURE_COLUMN,
    filter_finite_measures,
    yearly,
)
from landfall.functions import lineage, names
from landfall.operators.profiling import preview_table, profile_table
from landfall.plans.workspace import FOCUS_ENTITY, RUN_TIMES, Workspace, load
from landfall.schema.model import ReadOptions
from landfall.sinks import tables
from landfall.sinks.batch_table import BatchTable
from landfall.sources.readers import read_folder
from landfall.streaming import runner
from landfall.streaming.replay import ReplayStream, split_by_time

_PANEL = "emissions_panel"
_EVENTS = "wiki_changes"
_BACKFILL_TIME = datetime(2025, 4, 1, 12, tzinfo=UTC)


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read a folder of CSV files, inferring types and keeping the source column names."""
    folder = Workspace(spark, data_dir).land("csv_files")
    return read_folder(spark, folder, ReadOptions("csv", infer_types=True))


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``read_csv`` output with column names that are valid in any table format."""
    return names.sanitize_columns(read_csv(spark, data_dir))


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to a table and read it back by its qualified name."""
    return tables.read_table(spark, Workspace(spark, data_dir).store(_PANEL))


def inspect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to a table and return row, null and distinct counts for each column."""
    return profile_table(spark, Workspace(spark, data_dir).store(_PANEL))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to a table and return ten arbitrary rows."""
    return preview_table(spark, Workspace(spark, data_dir).store(_PANEL), 10)


def write_to_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layer schemas and write each entity's yearly maximum to silver."""
    workspace = Workspace(spark, data_dir)
    return tables.overwrite_table(
        yearly(workspace.load(_PANEL), F.max), workspace.lake.silver("yearly")
    )


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the panel table in place, keeping only rows with a finite measure."""
    table = Workspace(spark, data_dir).store(_PANEL)
    return tables.overwrite_table(filter_finite_measures(spark.table(table)), table)


def append_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the panel, then all downloaded records, evolving the schema to add ``url``."""
    workspace = Workspace(spark, data_dir)
    downloads_df = snapshots.get_logged_downloads(
        workspace.load("web_responses"), "csv"
    )
    records_df = snapshots.parse_csv_downloads(downloads_df, F.col("url"))
    table = BatchTable(spark, workspace.lake.bronze("emissions"))
    table.append(workspace.load(_PANEL), 0)
    table.append(records_df.withColumnRenamed("origin", "url"), 1)
    return table.read()


def stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change events into a new table, appending them as they arrive."""
    workspace = Workspace(spark, data_dir)
    events_df = workspace.load(_EVENTS)
    table = workspace.lake.bronze("events")
    replay = ReplayStream(events_df, workspace.landing)
    query = runner.stream_to_table(replay.stream, table, workspace.path("checkpoint"))
    try:
        for batch_df in split_by_time(events_df, "ingested_at", RUN_TIMES):
            replay.deliver(batch_df)
        runner.wait_until_idle(query, timeout=None)
    finally:
        query.stop()
    return spark.table(table)


def with_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a constant ``unit`` column to the panel."""
    return load(spark, data_dir, _PANEL).withColumn("unit", F.lit("t/person"))


def with_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the full path of each row's source file to the panel."""
    return lineage.with_source_file(load(spark, data_dir, _PANEL))


def with_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ingestion timestamp and load date to the panel, using a fixed backfill time."""
    panel_df = load(spark, data_dir, _PANEL)
    return lineage.with_ingest_time(
        panel_df, date_column=lineage.LOAD_DATE, now=_BACKFILL_TIME
    )


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns used by the reports."""
    return load(spark, data_dir, _PANEL).select("entity", "year", MEASURE_COLUMN)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows from 2010 onward."""
    return load(spark, data_dir, _PANEL).where(F.col("year") >= FIRST_REPORT_YEAR)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows for Poland."""
    return load(spark, data_dir, _PANEL).where(F.col("entity") == FOCUS_ENTITY)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows with a non-null measure."""
    return load(spark, data_dir, _PANEL).where(F.isnotnull(MEASURE_COLUMN))


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows from 2010 onward that have a finite measure."""
    return filter_finite_measures(load(spark, data_dir, _PANEL), FIRST_REPORT_YEAR)


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the measure by entity and year."""
    return yearly(load(spark, data_dir, _PANEL), F.avg)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's maximum finite measure across all years."""
    finite_df = filter_finite_measures(load(spark, data_dir, _PANEL))
    return finite_df.groupBy("entity").agg(
        F.max(MEASURE_COLUMN).alias(reports.MAX_COLUMN)
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort entities by their maximum measure in descending order."""
    return group_max(spark, data_dir).orderBy(F.desc(reports.MAX_COLUMN), "entity")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of ``sort_rows`` without a full sort."""
    return sort_rows(spark, data_dir).limit(10)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change events."""
    return load(spark, data_dir, _EVENTS).agg(F.count("*").alias("n_rows"))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change events by type and namespace, including groups with null keys."""
    return load(spark, data_dir, _EVENTS).groupBy("type", "namespace").count()
