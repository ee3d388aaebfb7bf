"""Plans that demonstrate each folder ingestion option in isolation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes.events import EVENT_READ_OPTIONS
from landfall.emissions.deliveries import SOURCE_MEASURE_COLUMN
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.plans.bronze import CSV_AS_TEXT
from landfall.plans.workspace import LATE_RUN, SMALL_BATCH_FILES, Workspace
from landfall.schema.model import INGEST_BATCH, ReadOptions
from landfall.schema.views import compute_column_usage, parse_rescued_data
from landfall.storage import StoragePath
from landfall.streaming.ingest import FolderIngest

_JSON_AS_TEXT = replace(CSV_AS_TEXT, file_format="json")


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV folder with default options: string columns with their source names."""
    workspace = Workspace(spark, data_dir)
    return (
        _ingest_archive(workspace, "csv_files", ReadOptions()).read().drop(INGEST_BATCH)
    )


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON folder with default options: string columns, nested values as raw JSON."""
    workspace = Workspace(spark, data_dir)
    return (
        _ingest_archive(workspace, "json_files", ReadOptions())
        .read()
        .drop(INGEST_BATCH)
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON folder's column types, including nested types, without schema hints."""
    workspace = Workspace(spark, data_dir)
    ingest = _ingest_archive(
        workspace, "json_files", ReadOptions("json", infer_types=True)
    )
    return compute_column_usage(ingest.read(), ingest.schema()).drop("since_batch")


def schema_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hint two JSON columns as numeric, since quoted values would otherwise make them strings."""
    workspace = Workspace(spark, data_dir)
    options = replace(
        _JSON_AS_TEXT, hints=f"Year bigint, `{SOURCE_MEASURE_COLUMN}` double"
    )
    bronze_df = _ingest_archive(workspace, "json_files", options).read()
    return bronze_df.select(
        workspace.file_path(), "Year", f"`{SOURCE_MEASURE_COLUMN}`"
    ).toDF("file_path", "year", "emissions")


def rescue_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every rescued value and malformed line in the event files."""
    workspace = Workspace(spark, data_dir)
    bronze_df = _ingest_archive(workspace, "event_files", EVENT_READ_OPTIONS).read()
    return bronze_df.select(
        workspace.file_path(), F.explode(parse_rescued_data()).alias("field", "text")
    )


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON folder 50 files at a time and count the files and rows per batch."""
    workspace = Workspace(spark, data_dir)
    workspace.land("json_files")
    ingest = workspace.ingest(_JSON_AS_TEXT, SMALL_BATCH_FILES)
    ingest.run()
    agg_exprs = F.count_distinct(SOURCE_FILENAME).alias("n_files"), F.count("*").alias(
        "n_rows"
    )
    return ingest.read().groupBy(INGEST_BATCH).agg(*agg_exprs)


def drain_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire JSON backlog in one blocking call and count the rows per file."""
    workspace = Workspace(spark, data_dir)
    return _count_rows_per_file(
        workspace, _ingest_archive(workspace, "json_files", _JSON_AS_TEXT)
    )


def resume_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files over three runs; per-file row counts show exactly-once loading."""
    workspace = Workspace(spark, data_dir)
    return _count_rows_per_file(
        workspace,
        _ingest_archive_incrementally(workspace, "event_files", EVENT_READ_OPTIONS),
    )


def schema_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema version history of the event files after three runs."""
    workspace = Workspace(spark, data_dir)
    return _ingest_archive_incrementally(
        workspace, "event_files", EVENT_READ_OPTIONS
    ).schemas.versions()


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON over three runs as new fields appear, and count the values per column."""
    ingest = _ingest_archive_incrementally(
        Workspace(spark, data_dir), "json_files", _JSON_AS_TEXT
    )
    return compute_column_usage(ingest.read(), ingest.schema()).select(
        "key", "n_values"
    )


def ingest_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest continuously while CSV files arrive, and count the rows per file."""
    workspace = Workspace(spark, data_dir)
    StoragePath(spark, workspace.landing).make_folder()
    ingest = workspace.ingest(CSV_AS_TEXT)
    active_ingest = ingest.start()
    try:
        for _ in workspace.land_over_time("csv_files", [LATE_RUN]):
            active_ingest.catch_up(timeout=None)
    finally:
        active_ingest.stop()
    return _count_rows_per_file(workspace, ingest)


def _ingest_archive(
    workspace: Workspace, archive: str, options: ReadOptions
) -> FolderIngest:
    workspace.land(archive)
    ingest = workspace.ingest(options)
    ingest.run()
    return ingest


def _ingest_archive_incrementally(
    workspace: Workspace, archive: str, options: ReadOptions
) -> FolderIngest:
    for _ in workspace.land_over_time(archive):
        workspace.ingest(options).run()
    return workspace.ingest(options)


def _count_rows_per_file(workspace: Workspace, ingest: FolderIngest) -> DataFrame:
    return (
        ingest.read().groupBy(workspace.file_path()).agg(F.count("*").alias("n_rows"))
    )
