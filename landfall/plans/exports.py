"""Plans that export tables to files and read them back."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.panel import PANEL_SCHEMA
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch
from landfall.functions.paths import file_name
from landfall.plans.workspace import RUN_TIMES, SMALL_BATCH_FILES, Workspace
from landfall.schema.model import ReadOptions
from landfall.sinks import files
from landfall.sinks.tables import overwrite_table, read_table, validate_row_count
from landfall.sources.readers import read_export
from landfall.streaming.ingest import BRONZE_READ_OPTIONS
from landfall.streaming.replay import split_by_time


def export_csv_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel table as 1,000 CSV shards, and read back each row with its file name."""
    workspace = Workspace(spark, data_dir)
    panel_df = read_table(spark, workspace.store("emissions_panel"))
    files.export_csv_shards(panel_df, workspace.landing)
    exported_df = read_export(
        spark, workspace.landing, panel_df.schema, "shard", keep_empty_text=False
    )
    return exported_df.withColumn("shard", file_name(F.col("shard")))


def lossless_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the change events as CSV and reload them losslessly into a new table."""
    workspace = Workspace(spark, data_dir)
    events_df = workspace.load("wiki_changes")
    files.export_csv_shards(events_df, workspace.landing, n_files=None)
    exported_df = read_export(spark, workspace.landing, events_df.schema)
    return overwrite_table(exported_df, workspace.lake.bronze("changes_copy"))


def bronze_export_reingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV into bronze, export 1,000 shards, and reingest them, preserving lineage."""
    workspace = Workspace(spark, data_dir)
    workspace.land("csv_files")
    hints = "Entity string, Year bigint"
    options = replace(
        BRONZE_READ_OPTIONS, file_format="csv", hints=hints, match=NameMatch.IGNORE_CASE
    )
    bronze_ingest = workspace.ingest(options)
    bronze_ingest.run()
    files.export_csv_shards(bronze_ingest.read(), workspace.path("shards"))
    # Skip lineage on the second ingest to preserve the first table's lineage columns.
    shard_options = ReadOptions("csv", f"{hints}, {SOURCE_FILENAME} string")
    shard_ingest = workspace.ingest(shard_options, SMALL_BATCH_FILES, folder="shards")
    shard_ingest.run()
    validate_row_count(bronze_ingest.read(), shard_ingest.read())
    return (
        shard_ingest.read()
        .groupBy(workspace.file_path(), F.col("Entity").alias("entity"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
        )
    )


def land_csv_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change events as CSV to three landing subfolders, and count the rows in each."""
    workspace = Workspace(spark, data_dir)
    events_df = workspace.load("wiki_changes")
    for batch_number, batch_df in enumerate(
        split_by_time(events_df, "ingested_at", RUN_TIMES), start=1
    ):
        files.land_csv(batch_df, workspace.landing, f"delivery_{batch_number}")
    landed_df = read_export(spark, workspace.landing, events_df.schema, SOURCE_FILENAME)
    subfolder = F.substring_index(workspace.file_path(), "/", 1).alias("delivery")
    return landed_df.groupBy(subfolder).agg(F.count("*").alias("n_rows"))


def append_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the panel to a folder as JSON Lines, and read the folder back."""
    workspace = Workspace(spark, data_dir)
    panel_df = workspace.load("emissions_panel")
    has_rows = files.append_json(panel_df, workspace.landing)
    return spark.read.json(workspace.landing, PANEL_SCHEMA) if has_rows else panel_df
