"""Plans that audit landing folders before or after ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch
from landfall.functions.paths import is_data_file, is_visible
from landfall.plans.workspace import LATE_RUN, Workspace, load
from landfall.schema import inference
from landfall.schema.model import ReadOptions
from landfall.sources import audits, listing
from landfall.sources.archive import read_archive_contents
from landfall.sources.csv_records import CsvRecords
from landfall.sources.json_records import JsonRecords

ARCHIVES = ("csv_files", "json_files", "event_files")


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all data and non-data files in the CSV landing folder, flagging those to ingest."""
    files_df = listing.list_files(spark, Workspace(spark, data_dir).land("csv_files"))
    return files_df.withColumn("is_data", is_data_file(F.col("file_path"), "csv"))


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in all three landing folders, with paths prefixed by folder name."""
    workspace = Workspace(spark, data_dir)
    for archive in ARCHIVES:
        workspace.land(archive, f"{workspace.landing}/{archive}")
    return listing.list_files(spark, workspace.landing)


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the file format of each of the three landing folders, ignoring hidden files."""
    files_df = list_files(spark, data_dir).where(is_visible(F.col("file_path")))
    entries_df = files_df.select(
        F.substring_index("file_path", "/", 1).alias("folder"),
        F.col("file_path").alias("entry_name"),
    )
    return listing.detect_formats(entries_df)


def detect_folder_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each folder in the listings table as CSV, JSON, empty or unsupported."""
    return listing.detect_formats(load(spark, data_dir, "folder_listings"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field of each CSV file to a sanitized, unique column name."""
    files_df = read_archive_contents(load(spark, data_dir, "csv_files"), "csv")
    return audits.build_column_name_mapping(files_df).withColumnRenamed(
        "source_file", "file_path"
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV deliveries added, dropped or reordered columns relative to the first."""
    archive_df = load(spark, data_dir, "csv_files")
    arrivals_df = archive_df.select(
        F.col("file_path").alias("source_file"), "arrived_at"
    )
    drift_df = audits.detect_header_drift(
        read_archive_contents(archive_df, "csv"), arrivals_df
    )
    return drift_df.withColumnRenamed("source_file", "file_path")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all CSV files, and include the supporting counts."""
    records = CsvRecords(
        read_archive_contents(load(spark, data_dir, "csv_files"), "csv")
    )
    stats_df = inference.collect_csv_type_stats(
        inference.cells(records, NameMatch.NAMED_ONLY)
    )
    types_df = inference.infer_narrowest_types(stats_df, inference.format_path())
    return types_df.withColumnRenamed("path", "column_name")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field path, at any nesting depth, across all JSON files."""
    records = JsonRecords(
        read_archive_contents(load(spark, data_dir, "json_files"), "json")
    )
    stats_df = inference.collect_json_type_stats(
        inference.cells(records, NameMatch.EXACT)
    )
    types_df = inference.infer_narrowest_types(stats_df, inference.format_path())
    return types_df.select("path", "n_values", "n_files", "inferred_type")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the earlier CSV files, land the rest, and reconcile all files and record counts."""
    workspace = Workspace(spark, data_dir)
    ingest = workspace.ingest(ReadOptions("csv", lineage=(SOURCE_FILENAME,)))
    for run_number in workspace.land_over_time("csv_files", [LATE_RUN]):
        if run_number == 1:
            ingest.run()
    return audits.reconcile_files(spark, workspace.landing, ingest.table.name)
