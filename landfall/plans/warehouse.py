"""A plan that reopens and updates tables written by an earlier Spark session."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.panel import FIRST_REPORT_YEAR
from landfall.operators.profiling import profile_table
from landfall.plans.workspace import LATE_RUN, Workspace, load
from landfall.session import checkpointed
from landfall.sinks.tables import detach_table, overwrite_table
from landfall.streaming.replay import ReplayStream, split_by_time
from landfall.streaming.runner import stream_to_table

_TABLES = ("snapshot", "changes")


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen two tables in a new session (Parquet and ORC); overwrite one, stream to the other."""
    profiles = (
        _profile_reopened_tables(spark, data_dir, table_format)
        for table_format in ("parquet", "orc")
    )
    return reduce(DataFrame.union, profiles)


def _profile_reopened_tables(
    spark: SparkSession, data_dir: str, table_format: str
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    snapshot_table, changes_table = map(workspace.lake.bronze, _TABLES)

    def write_tables(panel_df: DataFrame, events_df: DataFrame) -> None:
        overwrite_table(panel_df, snapshot_table, table_format)
        replay = ReplayStream(events_df, workspace.landing)
        replay.deliver(events_df)
        stream_to_table(
            replay.stream,
            changes_table,
            workspace.path("checkpoint"),
            table_format,
            available_now=True,
        ).awaitTermination()

    def build_profile(session: SparkSession, stage: str, name: str) -> DataFrame:
        labels = {"table_format": table_format, "stage": stage, "table_name": name}
        stats_df = profile_table(session, workspace.lake.bronze(name)).drop(
            "position", "data_type"
        )
        return checkpointed(
            stats_df.select(*(F.lit(v).alias(k) for k, v in labels.items()), "*")
        )

    early_events_df, _ = split_by_time(
        workspace.load("wiki_changes"), "ingested_at", [LATE_RUN]
    )
    write_tables(
        workspace.load("emissions_panel").where(F.col("year") < FIRST_REPORT_YEAR),
        early_events_df,
    )
    # Sessions in one process share a catalog, so detach the tables to simulate a new process.
    detach_table(spark, snapshot_table)
    detach_table(spark, changes_table)

    new_session = spark.newSession()
    profiles = [build_profile(new_session, "reopened", name) for name in _TABLES]
    _, late_events_df = split_by_time(
        load(new_session, data_dir, "wiki_changes"), "ingested_at", [LATE_RUN]
    )
    write_tables(load(new_session, data_dir, "emissions_panel"), late_events_df)
    new_session.catalog.refreshTable(changes_table)
    profiles += [build_profile(new_session, "final", name) for name in _TABLES]
    return reduce(DataFrame.union, profiles)
