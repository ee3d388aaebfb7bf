"""Streaming plans that update a table incrementally, resuming from saved state between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.changes import streams
from landfall.emissions.deliveries import EntityAverages
from landfall.plans.workspace import RUN_TIMES, Workspace
from landfall.streaming.replay import ReplayStream, split_by_time


def stream_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running event counts per site and bot flag."""
    return _replay_events(spark, data_dir, streams.follow_activity_counts)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per site and hour, with a one-hour watermark to keep state bounded."""
    return _replay_events(spark, data_dir, streams.follow_hourly_activity)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate change events that the stream redelivers after reconnects."""
    return _replay_events(spark, data_dir, streams.follow_distinct_events)


def stream_page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each page from out-of-order change events."""
    return _replay_events(spark, data_dir, streams.follow_page_state)


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for pages with at least five edits from multiple users in a ten-minute window."""
    return _replay_events(spark, data_dir, streams.follow_edit_bursts)


def stream_new_page_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join page creations to edits made by other users within the first hour."""
    return _replay_events(spark, data_dir, streams.follow_new_page_edits)


def stream_entity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running mean and maximum emissions per entity, reading each CSV delivery once."""
    workspace = Workspace(spark, data_dir)
    averages = EntityAverages(spark, workspace.lake.gold("entity_averages"))
    for _ in workspace.land_over_time("csv_files"):
        averages.add_new_files(workspace.landing, workspace.path("progress"))
    return averages.read()


def _replay_events(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str, str], DataFrame]
) -> DataFrame:
    """Replay the change events in ingestion order, running ``job`` after each batch."""
    workspace = Workspace(spark, data_dir)
    events_df = workspace.load("wiki_changes")
    replay = ReplayStream(events_df, workspace.landing)
    for batch_df in split_by_time(events_df, "ingested_at", RUN_TIMES):
        replay.deliver(batch_df)
        result_df = job(
            replay.stream, workspace.lake.gold("current"), workspace.path("checkpoint")
        )
    return result_df
