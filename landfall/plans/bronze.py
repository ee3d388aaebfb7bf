"""Plans that ingest landing folders into bronze tables."""

import json
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes.events import EVENT_FIELDS, EVENT_READ_OPTIONS
from landfall.emissions.deliveries import SOURCE_MEASURE_COLUMN
from landfall.functions.expressions import column, array_join_or_null
from landfall.functions.lineage import SOURCE_FILENAME
from landfall.functions.names import NameMatch, clean_name
from landfall.functions.values import as_integer, as_number
from landfall.plans.landing import ARCHIVES
from landfall.plans.workspace import (
    EARLY_RUN,
    LATE_RUN,
    SMALL_BATCH_FILES,
    Workspace,
    interrupt,
)
from landfall.schema.model import INGEST_BATCH, FileSchema, ReadOptions
from landfall.schema.views import (
    compute_column_usage,
    get_populated_labels,
    is_corrupt_record,
    get_path_types,
    parse_rescued_data,
    union_tables,
    flatten_values_by_path,
)
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, LoadedBatch
from landfall.streaming.redelivery import DeduplicatingIngest

CSV_AS_TEXT = ReadOptions("csv", lineage=(SOURCE_FILENAME,))


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messy CSV files with type inference, sanitized column names and lineage.

    Key columns use schema hints so that a code such as 007 keeps its leading zeros.
    """
    workspace = Workspace(spark, data_dir)
    workspace.land("csv_files")
    hints = "Entity string, Code string, Year bigint"
    ingest = workspace.ingest(replace(BRONZE_READ_OPTIONS, hints=hints))
    ingest.run()
    schema = ingest.schema()
    populated_labels = get_populated_labels(
        {col.name: col.key for col in schema.columns}
    )
    return ingest.read().select(
        workspace.file_path(),
        *(F.col(name).alias(name.lower()) for name in ("Entity", "Code", "Year")),
        _parse_emissions(schema),
        F.array_join(populated_labels, ",").alias("filled_columns"),
    )


def bronze_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nested JSON files with type inference, sanitized column names and lineage.

    Fields used by the report have schema hints; other columns and struct fields are inferred.
    """
    workspace = Workspace(spark, data_dir)
    workspace.land("json_files")
    hints = "Entity string, Year bigint, `source.info` struct<agency: string>, tags array<string>"
    ingest = workspace.ingest(replace(BRONZE_READ_OPTIONS, hints=hints))
    ingest.run()
    schema = ingest.schema()
    labels = {col.name: clean_name(col.key).lower() for col in schema.columns}
    populated_labels = F.array_remove(get_populated_labels(labels), "")
    return ingest.read().select(
        workspace.file_path(),
        F.col("Entity").alias("entity"),
        F.col("Year").alias("year"),
        _parse_emissions(schema),
        "source_info.agency",
        F.array_size("tags").alias("n_tags"),
        F.when(~is_corrupt_record(), F.array_join(populated_labels, ",")).alias(
            "filled_columns"
        ),
        is_corrupt_record().alias("broken"),
    )


def bronze_open_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing folder, inferring its format and schema, and union the bronze tables."""
    workspace = Workspace(spark, data_dir)
    bronze_dfs = []
    for archive in ARCHIVES:
        workspace.land(archive, workspace.path(archive))
        ingest = workspace.ingest(BRONZE_READ_OPTIONS, folder=archive)
        ingest.run()
        bronze_dfs.append(ingest.read())
    return union_tables(*bronze_dfs)


def scheduled_bronze_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV ingest four times as files arrive, and report file and row counts per run."""
    workspace = Workspace(spark, data_dir)
    options = replace(BRONZE_READ_OPTIONS, file_format="csv")
    runs = [
        workspace.ingest(options).run() for _ in workspace.land_over_time("csv_files")
    ]
    runs.append(workspace.ingest(options).run())

    def summarize_run(run_number: int) -> Column:
        is_new = F.col("run") == run_number
        return F.struct(
            F.lit(run_number).alias("run"),
            F.count_if(is_new).alias("new_files"),
            F.sum(F.when(is_new, F.col("count"))).alias("new_rows"),
            F.sum(F.when(F.col("run") <= run_number, F.col("count"))).alias(
                "total_rows"
            ),
        )

    bronze_df = workspace.ingest(options).read()
    file_counts_df = bronze_df.groupBy(
        SOURCE_FILENAME, _run_number_for_batch(INGEST_BATCH, runs)
    ).count()
    summaries = F.array(*map(summarize_run, range(1, len(runs) + 1))).alias("summaries")
    return file_counts_df.agg(summaries).select(F.inline("summaries")).fillna(0)


def evolving_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as strings in batches of 50 files, across a restart.

    Returns one row per non-null cell in a named column.
    """
    workspace = Workspace(spark, data_dir)
    for _ in workspace.land_over_time("csv_files", [EARLY_RUN]):
        ingest = workspace.ingest(
            replace(CSV_AS_TEXT, match=NameMatch.NAMED_ONLY), SMALL_BATCH_FILES
        )
        ingest.run()
    schema = ingest.schema()
    return (
        ingest.read()
        .select(
            workspace.file_path(),
            _text(schema, "Entity").alias("entity"),
            _text(schema, "Year").alias("year"),
            F.inline(_build_cell_array(schema)),
        )
        .where(F.isnotnull("cell"))
    )


def rate_limited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the CSV backlog in batches of 50 files, and report which batch loaded each file."""
    workspace = Workspace(spark, data_dir)
    workspace.land("csv_files")
    ingest = workspace.ingest(CSV_AS_TEXT, SMALL_BATCH_FILES)
    ingest.run()
    return (
        ingest.read()
        .groupBy(workspace.file_path(), F.col(INGEST_BATCH).alias("batch"))
        .agg(F.count("*").alias("n_rows"))
        .select("file_path", "n_rows", "batch")
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV in three runs, and report each column's first run, type and rescued count."""
    workspace = Workspace(spark, data_dir)
    options = ReadOptions("csv", infer_types=True, match=NameMatch.NAMED_ONLY)
    runs = [
        workspace.ingest(options).run() for _ in workspace.land_over_time("csv_files")
    ]
    ingest = workspace.ingest(options)
    return compute_column_usage(ingest.read(), ingest.schema()).select(
        F.col("key").alias("column_name"),
        _run_number_for_batch("since_batch", runs).alias("first_run"),
        F.col("type").alias("stored_type"),
        "n_values",
        "n_rescued",
    )


def evolve_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nested JSON with schema drift in three runs; list stored and rescued values by path.

    Each path keeps the type inferred in the run where it first appeared.
    """
    workspace = Workspace(spark, data_dir)
    options = ReadOptions(
        "json", infer_types=True, lineage=(SOURCE_FILENAME,), defer_empty=True
    )
    path_metadata = {}
    for run_number in workspace.land_over_time("nested_files"):
        ingest = workspace.ingest(options)
        ingest.run()
        for path, type_name in get_path_types(ingest.schema()).items():
            path_metadata.setdefault(
                path, {"stored_type": type_name, "first_run": run_number}
            )

    schema = ingest.schema()
    report_id = F.coalesce(
        _text(schema, "report_id"), parse_rescued_data()["report_id"]
    )
    metadata_schema = "map<string, struct<stored_type: string, first_run: int>>"
    normalized_path = F.regexp_replace("path", r"\[\d+\]", "[]")
    values_df = ingest.read().select(
        workspace.file_path(),
        as_integer(report_id).alias("report_id"),
        F.inline(flatten_values_by_path(schema)),
    )
    return values_df.withColumn(
        "origin",
        F.from_json(F.lit(json.dumps(path_metadata)), metadata_schema)[normalized_path],
    ).select(
        "file_path",
        "report_id",
        _to_source_path(schema),
        "origin.*",
        *values_df.columns[3:],
    )


def hinted_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files with ten schema hints, and list rescued values and extra fields."""
    workspace = Workspace(spark, data_dir)
    workspace.land("event_files")
    ingest = workspace.ingest(EVENT_READ_OPTIONS)
    ingest.run()
    extra_fields = {
        col.name: col.key
        for col in ingest.schema().columns
        if col.key not in EVENT_FIELDS
    }
    rescued_entries = F.transform(
        F.sort_array(F.map_entries(parse_rescued_data())),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]),
    )
    return ingest.read().select(
        workspace.file_path(),
        *EVENT_FIELDS,
        F.array_join(rescued_entries, "|").alias("rescued"),
        array_join_or_null(get_populated_labels(extra_fields), ",").alias(
            "extra_fields"
        ),
    )


def crash_restart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after a batch is written but before it is committed, then restart.

    Ingestion must be exactly-once: each file's row count in the table must equal its line count.
    """
    workspace = Workspace(spark, data_dir)
    workspace.land("event_files")
    with suppress(InterruptedError):
        workspace.ingest(EVENT_READ_OPTIONS, SMALL_BATCH_FILES).run(on_batch=interrupt)
    restarted_ingest = workspace.ingest(EVENT_READ_OPTIONS, SMALL_BATCH_FILES)
    restarted_ingest.run()
    return (
        restarted_ingest.read()
        .groupBy(workspace.file_path())
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_corrupt_record()).alias("n_broken"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def skip_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest event files in two runs, skipping duplicate files.

    Returns each file's path, the path of its original, and the number of rows loaded from it.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.lake.bronze("events")
    ledger_table = workspace.lake.bronze("deliveries")
    arrivals_df = workspace.load("event_files")
    state_dir = workspace.path("state")
    for _ in workspace.land_over_time("event_files", [LATE_RUN]):
        ingest = DeduplicatingIngest(
            spark,
            workspace.landing,
            table,
            state_dir,
            ledger_table,
            EVENT_READ_OPTIONS,
            arrivals=arrivals_df,
        )
        ingest.run()
    row_counts_df = (
        ingest.read().groupBy(workspace.file_path()).agg(F.count("*").alias("n_loaded"))
    )
    deliveries_df = ingest.ledger.read().select(
        workspace.file_path("source_file"),
        workspace.file_path("original_file").alias("original_path"),
    )
    return deliveries_df.join(row_counts_df, "file_path", "left").fillna(0)


def _run_number_for_batch(batch_id: str, runs: list[list[LoadedBatch]]) -> Column:
    """Map the ``batch_id`` column to the 1-based number of the run that loaded the batch."""
    in_run_flags = (
        F.col(batch_id).isin([batch.id for batch in batches]) for batches in runs
    )
    return F.array_position(F.array(*in_run_flags), True).cast("int").alias("run")


def _text(schema: FileSchema, source_name: str) -> Column:
    """Return a source column cast to string, or null if it is not in the schema."""
    source_col = schema.find(schema.match.key(source_name))
    return (column(source_col.name) if source_col else F.lit(None)).cast("string")


def _parse_emissions(schema: FileSchema) -> Column:
    return as_number(_text(schema, SOURCE_MEASURE_COLUMN)).alias("emissions")


def _build_cell_array(schema: FileSchema) -> Column:
    cells = (
        F.struct(F.lit(col.key).alias("column_name"), column(col.name).alias("cell"))
        for col in schema.columns
    )
    return F.array(*cells).cast("array<struct<column_name: string, cell: string>>")


def _to_source_path(schema: FileSchema) -> Column:
    """Return ``path`` with its root restored to the source field name if the column was renamed."""
    root = F.regexp_extract("path", r"\A[^>\[]*", 0)
    suffix = F.substr("path", F.length(root) + 1)
    renamed_cols = (col for col in schema.columns if col.name != col.key)
    source_paths = (
        F.when(root == col.name, F.concat(F.lit(col.key), suffix))
        for col in renamed_cols
    )
    return F.coalesce(*source_paths, "path").alias("path")
