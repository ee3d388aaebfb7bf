"""Exact activity reports by site, page, user and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import all_present
from landfall.functions.times import SECONDS_PER_HOUR, period_number
from landfall.operators.joins import skew_join
from landfall.operators.ranking import top_n_per_group
from landfall.session import checkpointed

PAGE_KEY = ("server_name", "title")


def count_events_by_site(events: DataFrame) -> DataFrame:
    """Count events per site and bot flag, ordered by descending count."""
    counts = events.groupBy("server_name", "bot").count()
    return counts.orderBy(F.desc("count"), "server_name", "bot")


def get_top_pages(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequently changed pages for each site."""
    page_stats = (
        events.where(all_present(*PAGE_KEY))
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user").alias("n_editors"),
            F.count_if("bot").alias("n_bot"),
        )
    )
    return top_n_per_group(
        page_stats, ["server_name"], [F.desc("n_events"), "title"], n
    ).select("server_name", "place", "title", "n_events", "n_editors", "n_bot")


def build_activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up activity by site, namespace and type. ``depth`` is a row's grouping key count."""
    keys = ["server_name", "namespace", "type"]
    counts = {
        "n_events": F.count("*"),
        "n_bot": F.count_if("bot"),
        "n_minor": F.count_if("minor"),
    }
    # Pre-aggregate per user, because a rollup duplicates its input once per grouping level.
    user_totals = events.groupBy(*keys, "user").agg(
        *(c.alias(name) for name, c in counts.items())
    )
    return (
        user_totals.rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in counts),
            F.count_distinct("user").alias("n_editors"),
        )
        .select("depth", *keys, *counts, "n_editors")
    )


def sessionize_edits(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Group each user's events into sessions, split at gaps longer than ``max_gap_seconds``.

    Events are bucketed into time slots of that length, so a session boundary never falls within a
    slot. Only the slots need sorting, not the individual events, even for very active users.
    """
    slot = period_number(F.col("timestamp"), max_gap_seconds).alias("slot")
    page_activity = checkpointed(
        events.where(all_present("user", "timestamp"))
        .groupBy("user", slot, *PAGE_KEY)
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("n_events"),
        )
    )
    user_window = Window.partitionBy("user").orderBy("slot")
    is_same_session = (
        F.try_subtract("first", F.lag("last").over(user_window)) <= max_gap_seconds
    )
    sessions = (
        page_activity.groupBy("user", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("start", F.when(is_same_session, None).otherwise(F.col("first")))
        .select(
            "user", "slot", F.max("start").over(user_window).alias("first_timestamp")
        )
    )
    return (
        skew_join(page_activity, sessions, ["user", "slot"])
        .groupBy("user", "first_timestamp")
        .agg(
            F.max("last").alias("last_timestamp"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct(*PAGE_KEY).alias("n_pages"),
        )
    )


def detect_activity_spikes(
    events: DataFrame, lookback_hours: int = 24, factor: int = 5, min_events: int = 10
) -> DataFrame:
    """Return the hours in which a site's event count exceeds ``factor`` times its trailing mean."""
    lookback = (
        Window.partitionBy("server_name")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    n_events = F.col("n_events")
    return (
        events.where(all_present("server_name", "timestamp"))
        .groupBy(
            "server_name",
            period_number(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("n_events"), F.count_if("bot").alias("n_bot"))
        .select(
            "server_name",
            F.try_multiply("hour", F.lit(SECONDS_PER_HOUR)).alias("hour_start"),
            "n_events",
            "n_bot",
            F.coalesce(F.sum(n_events).over(lookback), F.lit(0)).alias("n_before"),
        )
        .where(
            (n_events >= min_events)
            & (n_events * lookback_hours > F.col("n_before") * factor)
        )
    )
