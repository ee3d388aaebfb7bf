"""Plans for web downloads, replaying the requests and responses logged in ``web_responses``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions import revisions, snapshots
from landfall.emissions.reports import build_combined_report
from landfall.functions.expressions import column
from landfall.plans.workspace import FOCUS_ENTITY, LATE_RUN, RUN_TIMES, Workspace, load
from landfall.schema.views import to_typed_columns
from landfall.session import checkpointed
from landfall.sinks.web_snapshot import snapshot_csv
from landfall.sources import web
from landfall.streaming.replay import split_by_time

_RESPONSES_TABLE = "web_responses"
_CELLS_SCHEMA = """array<struct<
    column_name: string, stored_type: string,
    as_bigint: bigint, as_double: double, as_boolean: boolean, as_string: string
>>"""


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each request with a 15-second timeout, and store the response body or failure reason."""
    workspace = Workspace(spark, data_dir)
    table = workspace.lake.bronze("downloads")
    responses_df = web.fetch_urls(
        workspace.load(_RESPONSES_TABLE), table, transport=web.recorded_answer
    )
    return responses_df.select("fetch_id", "url", "outcome", "status", "body")


def emissions_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the CSV datasets and overwrite the emissions table with the latest valid ones."""
    workspace = Workspace(spark, data_dir)
    return snapshots.load_emissions(
        _replay_downloads(workspace, "csv"), workspace.lake.bronze("emissions")
    )


def metadata_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the metadata and store each URL's latest valid JSON document verbatim."""
    workspace = Workspace(spark, data_dir)
    return snapshots.load_metadata(
        _replay_downloads(workspace, "metadata"), workspace.lake.bronze("metadata")
    )


def snapshot_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both snapshot tables, then build the three emissions reports."""
    workspace = Workspace(spark, data_dir)
    bronze_schema = workspace.lake.schema("bronze")
    snapshots.refresh_snapshots(
        workspace.load(_RESPONSES_TABLE), bronze_schema, web.recorded_answer
    )
    return build_combined_report(
        spark.table(workspace.lake.bronze("emissions")), FOCUS_ENTITY
    )


def scheduled_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshots in three runs, and return each URL's state after every run."""
    workspace = Workspace(spark, data_dir)
    bronze_schema = workspace.lake.schema("bronze")
    state_dfs = []
    for run, requests_df in enumerate(
        split_by_time(workspace.load(_RESPONSES_TABLE), "fetched_at", RUN_TIMES), 1
    ):
        state_df = snapshots.refresh_snapshots(
            requests_df, bronze_schema, web.recorded_answer
        )
        state_dfs.append(checkpointed(state_df.select(F.lit(run).alias("run"), "*")))
    return reduce(DataFrame.union, state_dfs)


def open_schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the CSV downloads with an inferred schema, and unpivot to one row per cell."""
    workspace = Workspace(spark, data_dir)
    snapshot_df, schema = snapshot_csv(
        _replay_downloads(workspace, "csv"), workspace.lake.bronze("snapshot")
    )
    cells = (
        F.struct(
            F.lit(col.key),
            F.lit(col.data_type.simpleString()),
            *to_typed_columns(column(col.name), col.data_type),
        )
        for col in schema.columns
    )
    return snapshot_df.select(
        "url", "record_no", F.inline(F.array(*cells).cast(_CELLS_SCHEMA))
    )


def capture_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every valid JSON metadata download, including older versions."""
    return snapshots.filter_valid_documents(
        _load_logged_downloads(spark, data_dir, "metadata")
    )


def metadata_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of columns, types and units from each dataset's latest metadata."""
    documents_df = snapshots.get_latest_documents(
        _load_logged_downloads(spark, data_dir, "metadata")
    )
    return snapshots.build_column_catalog(documents_df)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that each dataset's latest download would insert, delete or update."""
    return revisions.diff_latest_snapshots(
        _load_logged_downloads(spark, data_dir, "csv")
    )


def emissions_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history in two runs, retaining values that snapshot overwrites discard."""
    table = Workspace(spark, data_dir).lake.silver("emissions_history")
    history = revisions.RevisionHistory(spark, table)
    for batch_df in split_by_time(
        _load_logged_downloads(spark, data_dir, "csv"), "fetched_at", [LATE_RUN]
    ):
        history.apply(batch_df)
    return history.read()


def _replay_downloads(workspace: Workspace, kind: str) -> DataFrame:
    bronze_schema = workspace.lake.schema("bronze")
    return snapshots.download(
        workspace.load(_RESPONSES_TABLE), kind, bronze_schema, web.recorded_answer
    )


def _load_logged_downloads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return snapshots.get_logged_downloads(load(spark, data_dir, _RESPONSES_TABLE), kind)
