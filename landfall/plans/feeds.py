"""Plans that process raw lines captured from the server-sent events (SSE) feed."""

from pyspark.sql import DataFrame, SparkSession

from landfall.changes import events
from landfall.changes.events import EVENT_FIELDS, EVENT_SCHEMA
from landfall.plans.workspace import RUN_TIMES, Workspace, load
from landfall.sources import feed
from landfall.storage import StoragePath
from landfall.streaming.replay import ReplayStream, split_by_time
from landfall.streaming.runner import wait_until_idle

_FEED_LINES_TABLE = "feed_lines"


def decode_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's payload with its capture ID and receive time."""
    return feed.decode_events(load(spark, data_dir, _FEED_LINES_TABLE)).drop("line")


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's payload with its title for quick inspection."""
    parsed_df = feed.parse_events(decode_sse(spark, data_dir), "title string")
    return parsed_df.select("seq", "capture_id", "payload", "title").fillna(
        {"title": "No title"}
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid event into typed columns."""
    return feed.parse_events(decode_sse(spark, data_dir), EVENT_SCHEMA).select(
        "seq", *EVENT_FIELDS
    )


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 valid events per capture; malformed lines do not count toward the limit."""
    first_events_df = feed.take_first_events(decode_sse(spark, data_dir))
    return first_events_df.select("capture_id", "position", "seq", "payload")


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capture's lines by type to detect connections with malformed or no events."""
    return feed.summarize_capture_health(load(spark, data_dir, _FEED_LINES_TABLE))


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed offset ranges that no capture received."""
    return feed.find_offset_gaps(load(spark, data_dir, _FEED_LINES_TABLE))


def feed_capture_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each capture's first 20 events to the landing folder as JSON Lines; read them back."""
    workspace = Workspace(spark, data_dir)
    StoragePath(spark, workspace.landing).make_folder()
    events.land_captures(workspace.load(_FEED_LINES_TABLE), workspace.landing)
    return spark.read.json(
        workspace.landing, f"capture_id bigint, position int, {EVENT_SCHEMA}"
    )


def feed_to_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured events, ingest them into bronze, and report activity per site."""
    workspace = Workspace(spark, data_dir)
    table = workspace.lake.bronze("events")
    state_dir = workspace.path("state")
    return events.report_feed_activity(
        workspace.load(_FEED_LINES_TABLE), workspace.landing, table, state_dir
    )


def continuous_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode feed lines with a streaming query as they arrive, restarting once from checkpoint."""
    workspace = Workspace(spark, data_dir)
    lines_df = workspace.load(_FEED_LINES_TABLE)
    table = workspace.lake.bronze("events")
    replay = ReplayStream(lines_df, workspace.landing)
    *pre_restart_dfs, post_restart_df = split_by_time(
        lines_df, "received_at", RUN_TIMES
    )
    for batch_dfs in (pre_restart_dfs, [post_restart_df]):
        query = events.start_feed_ingest(
            replay.stream, table, workspace.path("checkpoint")
        )
        try:
            for batch_df in batch_dfs:
                replay.deliver(batch_df)
                wait_until_idle(query)
            wait_until_idle(query, timeout=None)
        finally:
            query.stop()
    return spark.table(table).select("seq", *EVENT_FIELDS)
