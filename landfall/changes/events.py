"""The change event schema, and ingestion from a captured feed into a bronze table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.changes.activity import count_events_by_site
from landfall.functions.lineage import INGESTED_AT, SOURCE_FILENAME, with_ingest_time
from landfall.schema.model import ReadOptions
from landfall.session import checkpointed
from landfall.sinks.files import append_json
from landfall.sources.feed import (
    EVENTS_PER_CAPTURE,
    decode_events,
    take_first_events,
    parse_events,
)
from landfall.storage import StoragePath
from landfall.streaming.ingest import FolderIngest
from landfall.streaming.runner import stream_to_table

logger = logging.getLogger(__name__)

# Change event fields that have an explicit type in the schema.
EVENT_FIELDS = {
    "id": "bigint",
    "type": "string",
    "title": "string",
    "namespace": "bigint",
    "comment": "string",
    "user": "string",
    "bot": "boolean",
    "minor": "boolean",
    "server_name": "string",
    "timestamp": "bigint",
}
EVENT_SCHEMA = ", ".join(
    f"`{name}` {type_name}" for name, type_name in EVENT_FIELDS.items()
)
EVENT_READ_OPTIONS = ReadOptions(
    "json", EVENT_SCHEMA, lineage=(SOURCE_FILENAME, INGESTED_AT)
)


def land_captures(
    lines: DataFrame, folder: str, per_capture: int = EVENTS_PER_CAPTURE
) -> bool:
    """Append the first events of each capture to ``folder``. Return whether any were written."""
    raw_events = take_first_events(decode_events(lines).drop("line"), per_capture)
    events = parse_events(raw_events, EVENT_SCHEMA).select(
        "capture_id", "position", *EVENT_FIELDS
    )
    return append_json(checkpointed(events), folder)


def report_feed_activity(
    lines: DataFrame,
    folder: str,
    table: str,
    state_dir: str,
    per_capture: int = EVENTS_PER_CAPTURE,
) -> DataFrame:
    """Write captures to ``folder``, ingest new files into ``table`` and count events by site."""
    spark = lines.sparkSession
    StoragePath(spark, folder).make_folder()
    land_captures(lines, folder, per_capture)
    bronze = FolderIngest(spark, folder, table, state_dir, EVENT_READ_OPTIONS)
    bronze.run()
    logger.info("%s now holds %d events.", table, bronze.read().count())
    return count_events_by_site(bronze.read())


def start_feed_ingest(
    lines: DataFrame, table: str, checkpoint: str, table_format: str = "parquet"
) -> StreamingQuery:
    """Start a streaming query that parses feed lines and appends the typed events to ``table``."""
    events = parse_events(decode_events(lines), EVENT_SCHEMA).select(
        "seq", *EVENT_FIELDS
    )
    return stream_to_table(with_ingest_time(events), table, checkpoint, table_format)
