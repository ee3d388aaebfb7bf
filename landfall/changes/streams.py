"""Streaming jobs that maintain tables from change events.

Each job processes the data available since ``checkpoint``, updates its table after every
micro-batch, and returns the table. State that is small or can expire is kept in Spark's state
store. Jobs that accept arbitrarily late events could never evict their state, so they keep it in
tables instead, and each batch appends its changes or rewrites only the affected date partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.changes.activity import PAGE_KEY
from landfall.changes.events import EVENT_FIELDS
from landfall.functions.expressions import all_present
from landfall.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MAX_UNIX_SECONDS,
    partition_date,
    period_number,
    period_start,
)
from landfall.operators.joins import HotKeys
from landfall.schema.model import INGEST_BATCH
from landfall.sinks.batch_table import BatchTable
from landfall.sinks.keyed_table import LAST_RUN, KeyedTable
from landfall.sinks.merge_table import (
    MergeTable,
    max_row_aggregates,
    latest_row_aggregates,
)
from landfall.streaming.runner import drain_to_table

_DATE_COLUMN = "event_date"


def follow_activity_counts(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Maintain the event count and latest event time per site and bot flag."""
    keys = ["server_name", "bot"]
    counts = events.groupBy(*keys).agg(
        F.count("*").alias("count"), F.max("timestamp").alias("last_timestamp")
    )
    target = MergeTable(
        events.sparkSession,
        table,
        keys,
        latest_row_aggregates("count", "last_timestamp"),
    )
    return drain_to_table(
        table, counts, checkpoint, lambda batch, _: target.merge(batch), "update"
    )


def follow_hourly_activity(
    events: DataFrame, table: str, checkpoint: str, patience: str = "1 hour"
) -> DataFrame:
    """Count events per site and hour.

    ``patience`` is the watermark delay: events that are later than this may be dropped.
    """
    # Clamp the event time, because the watermark starts at the epoch and needs a valid timestamp.
    event_time = F.least(
        F.greatest("timestamp", F.lit(0)), F.lit(MAX_UNIX_SECONDS - SECONDS_PER_DAY)
    )
    hour_start = period_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")
    counts = (
        events.where(F.isnotnull("timestamp"))
        .select(
            "server_name",
            "bot",
            hour_start,
            F.timestamp_seconds(event_time).alias("clock"),
        )
        .withWatermark("clock", patience)
        .groupBy("server_name", "hour_start", F.window("clock", "1 hour"))
        .agg(F.count("*").alias("n_events"), F.count_if("bot").alias("n_bot"))
        .drop("window")
    )
    target = KeyedTable(
        events.sparkSession, table, ["server_name", "hour_start"], _DATE_COLUMN
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        target.upsert(
            batch.withColumn(_DATE_COLUMN, partition_date(F.col("hour_start")))
        )

    return drain_to_table(table, counts, checkpoint, upsert_batch, "update").drop(
        _DATE_COLUMN
    )


def follow_distinct_events(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Deduplicate events, no matter how late a duplicate arrives."""
    # Compare by digest to avoid rereading the text columns of stored events.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*EVENT_FIELDS)), 256))
    event_date = partition_date(F.col("timestamp"))
    target = KeyedTable(events.sparkSession, table, ["digest"], _DATE_COLUMN)

    def insert_new_events(batch: DataFrame, _: int) -> None:
        target.insert_missing(
            batch.withColumns({"digest": digest, _DATE_COLUMN: event_date})
        )

    result_df = drain_to_table(
        table, events.select(*EVENT_FIELDS), checkpoint, insert_new_events
    )
    return result_df.select(*EVENT_FIELDS)


def follow_page_state(events: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Maintain each page's change count, first change time and latest change."""
    changes = events.where(all_present(*PAGE_KEY, "timestamp")).select(
        *PAGE_KEY,
        F.lit(1).alias("n_events"),
        F.col("timestamp").alias("first_timestamp"),
        F.col("timestamp").alias("last_timestamp"),
        F.col("id").alias("last_id"),
        F.col("user").alias("last_user"),
    )
    aggregates = {
        "n_events": "sum(n_events)",
        "first_timestamp": "min(first_timestamp)",
        **max_row_aggregates("last_timestamp", "last_id", "last_user"),
    }
    target = MergeTable(events.sparkSession, table, PAGE_KEY, aggregates)
    return drain_to_table(table, changes, checkpoint, target.merge)


def follow_edit_bursts(
    events: DataFrame,
    table: str,
    checkpoint: str,
    window_seconds: int = 600,
    least_edits: int = 5,
    least_editors: int = 2,
) -> DataFrame:
    """Emit an alert for each page and sliding window that meets the edit and editor thresholds.

    Windows slide by half of ``window_seconds``. Per-user edit counts are stored in
    ``<table>_by_editor``.
    """
    spark = events.sparkSession
    window_key = [*PAGE_KEY, "window_start"]
    slide_seconds = window_seconds // 2
    latest_start = period_start(F.col("timestamp"), slide_seconds)
    window_starts = F.array(
        latest_start, F.try_subtract(latest_start, F.lit(slide_seconds))
    )
    edits = (
        events.where((F.col("type") == "edit") & all_present(*PAGE_KEY, "timestamp"))
        .select(*PAGE_KEY, "user", F.explode(window_starts).alias("window_start"))
        .withColumns(
            {"n_edits": F.lit(1), _DATE_COLUMN: partition_date(F.col("window_start"))}
        )
    )
    editor_counts = KeyedTable(
        spark, f"{table}_by_editor", [*window_key, "user"], _DATE_COLUMN
    )
    alerts = KeyedTable(spark, table, window_key, _DATE_COLUMN)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        affected_dates = editor_counts.accumulate(
            batch, batch_id, {"n_edits": F.sum("n_edits")}
        )
        alerts.upsert(
            editor_counts.read_partitions(affected_dates)
            .groupBy(*window_key, _DATE_COLUMN)
            .agg(
                F.sum("n_edits").alias("n_edits"),
                F.count("user").alias("n_editors"),
                F.max(LAST_RUN).alias(LAST_RUN),
            )
            .where(
                (F.col("n_edits") >= least_edits)
                & (F.col("n_editors") >= least_editors)
            )
            .where(F.col(LAST_RUN) == batch_id)
        )

    return drain_to_table(table, edits, checkpoint, upsert_alerts).drop(
        _DATE_COLUMN, LAST_RUN
    )


def follow_new_page_edits(
    events: DataFrame,
    table: str,
    checkpoint: str,
    within_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Join each page creation to other users' edits of the page in the next ``within_seconds``.

    Creations and edits are stored in ``<table>_seen`` with the id of the first batch they appeared
    in. A match is emitted by the batch in which its second side arrives, so it is appended exactly
    once.
    """
    spark = events.sparkSession
    event_key = [*PAGE_KEY, "type", "user", "timestamp"]
    page_events = events.where(
        F.col("type").isin("new", "edit") & all_present(*event_key)
    )
    seen_events = KeyedTable(spark, f"{table}_seen", event_key, _DATE_COLUMN)
    matches = BatchTable(spark, table)
    max_offset_days = within_seconds // SECONDS_PER_DAY + 1

    def append_matches(batch: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "first_batch": F.lit(batch_id).cast("bigint"),
            _DATE_COLUMN: partition_date(F.col("timestamp")),
        }
        affected_dates = seen_events.insert_missing(batch.withColumns(metadata_columns))
        scan_dates = {
            day + timedelta(offset)
            for day in affected_dates
            for offset in range(-max_offset_days, max_offset_days + 1)
        }
        is_new = F.col("first_batch") == batch_id
        matches.append(
            _join_new_matches(
                seen_events.read_partitions(list(scan_dates)), is_new, within_seconds
            ),
            batch_id,
        )

    result_df = drain_to_table(
        table, page_events.select(*event_key), checkpoint, append_matches
    )
    return result_df.drop(INGEST_BATCH)


def _join_new_matches(
    seen_events: DataFrame, is_new: Column, within_seconds: int
) -> DataFrame:
    """Return matches with at least one new side, joining on page and time slot, not page alone."""
    slot = period_number(F.col("timestamp"), within_seconds)
    creations = seen_events.where(F.col("type") == "new").select(
        *PAGE_KEY,
        F.explode(F.array(slot, slot + 1)).alias("slot"),
        F.col("user").alias("creator"),
        F.col("timestamp").alias("created_timestamp"),
        is_new.alias("is_new_creation"),
    )
    edits = seen_events.where(F.col("type") == "edit").select(
        *PAGE_KEY,
        slot.alias("slot"),
        F.col("user").alias("editor"),
        F.col("timestamp").alias("edited_timestamp"),
        is_new.alias("is_new_edit"),
    )
    hot_keys = HotKeys.measure(edits, [*PAGE_KEY, "slot"])
    delay = F.col("edited_timestamp") - F.col("created_timestamp")
    return (
        hot_keys.join(edits.where("is_new_edit"), creations)
        .union(
            hot_keys.join(
                edits.where("NOT is_new_edit"), creations.where("is_new_creation")
            )
        )
        .where(delay.between(0, within_seconds) & (F.col("editor") != F.col("creator")))
        .select(
            *PAGE_KEY,
            "creator",
            "created_timestamp",
            "editor",
            "edited_timestamp",
            delay.alias("delay_seconds"),
        )
    )
