"""Reports that shuffle compact sketches instead of raw events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.changes.activity import PAGE_KEY
from landfall.functions.expressions import all_present
from landfall.functions.times import unix_seconds, utc_date

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
_PERCENTILE_ACCURACY = 5_000
_PAGE_BUCKETS = 2**14


def build_daily_editor_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of ``editors`` per site and day."""
    # Hash usernames first, because the sketch ignores empty strings.
    editor_sketch = F.hll_sketch_agg(F.xxhash64("user"), _HLL_PRECISION)
    return (
        events.where(all_present("server_name", "user", "timestamp"))
        .groupBy("server_name", utc_date(F.col("timestamp")).alias("event_date"))
        .agg(F.count("*").alias("n_events"), editor_sketch.alias("editors"))
    )


def estimate_distinct_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors per site for each day and its trailing seven-day window."""

    def get_same_day_value(value: Column) -> Column:
        return F.max(F.when(F.col("days_later") == 0, value))

    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "server_name", F.date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            get_same_day_value(F.col("n_events")).alias("n_events"),
            get_same_day_value(F.hll_sketch_estimate("editors")).alias("editors_day"),
            F.hll_sketch_estimate(F.hll_union_agg("editors")).alias("editors_week"),
        )
        .where(F.isnotnull("n_events"))
    )


def compute_ingest_lag_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of ingestion lag per site, in seconds."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    lag = F.try_subtract(unix_seconds(F.col("ingested_at")), "timestamp")
    percentiles = F.percentile_approx(
        lag, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        events.where(F.isnotnull("timestamp"))
        .groupBy("server_name")
        .agg(
            F.count("*").alias("n_events"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(lag).alias("max_lag"),
        )
    )


def find_hot_pages(events: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: pages that account for at least ``1 / one_in`` of all changes.

    The first pass counts events in a fixed number of hash buckets (coarse counting; Fang et al.,
    VLDB 1998). A hot page must be in a heavy bucket, of which there are at most ``one_in``, so the
    second pass shuffles only a small fraction of the pages. The resulting counts are exact.
    """
    page_events = events.where(all_present(*PAGE_KEY))
    bucket = F.pmod(F.xxhash64(*PAGE_KEY), F.lit(_PAGE_BUCKETS))
    bucket_ids, counts = (
        page_events.groupBy(bucket).count().toArrow().to_pydict().values()
    )
    n_total = sum(counts)
    heavy_buckets = [
        bucket_id
        for bucket_id, count in zip(bucket_ids, counts)
        if count * one_in >= n_total
    ]
    return (
        page_events.where(bucket.isin(heavy_buckets))
        .groupBy(*PAGE_KEY)
        .agg(F.count("*").alias("n_estimated"))
        .where(F.col("n_estimated") * one_in >= n_total)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
    )
