"""Data quality checks, reports and models built on the bronze change events table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.changes import activity, bots, networks, rescue, sketches
from landfall.operators.profiling import profile_table
from landfall.plans.workspace import Workspace, load
from landfall.sinks.tables import overwrite_table

_EVENTS_TABLE = "wiki_changes"
_TRAINING_CUTOFF = "2025-03-24"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary events as a sanity check."""
    return load(spark, data_dir, _EVENTS_TABLE).limit(5)


def inspect_loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events to a table and return row, null and distinct counts for each column."""
    return profile_table(spark, Workspace(spark, data_dir).store(_EVENTS_TABLE))


def rescued_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rescued value counts and the most common rescued value per load date and field."""
    return rescue.summarize_rescued_fields(load(spark, data_dir, _EVENTS_TABLE))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by site and bot flag, sorted by descending count."""
    return activity.count_events_by_site(load(spark, data_dir, _EVENTS_TABLE))


def top_pages_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most changed pages per site, with editor and bot event counts."""
    return activity.get_top_pages(load(spark, data_dir, _EVENTS_TABLE))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by site, namespace and change type, with subtotals and a grand total."""
    return activity.build_activity_rollup(load(spark, data_dir, _EVENTS_TABLE))


def editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events using a 30-minute inactivity timeout."""
    return activity.sessionize_edits(load(spark, data_dir, _EVENTS_TABLE))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a site's event count exceeds five times its trailing 24-hour average."""
    return activity.detect_activity_spikes(load(spark, data_dir, _EVENTS_TABLE))


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a sketch per site and day, then estimate daily and weekly distinct editors."""
    workspace = Workspace(spark, data_dir)
    daily_df = sketches.build_daily_editor_sketches(workspace.load(_EVENTS_TABLE))
    return sketches.estimate_distinct_editors(
        overwrite_table(daily_df, workspace.lake.gold("editor_sketches"))
    )


def approx_ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of bronze ingestion lag per site."""
    return sketches.compute_ingest_lag_percentiles(load(spark, data_dir, _EVENTS_TABLE))


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that account for at least 0.1% of all changes."""
    return sketches.find_hot_pages(load(spark, data_dir, _EVENTS_TABLE))


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group human editors into communities: connected components linked by shared pages."""
    return networks.find_editor_communities(load(spark, data_dir, _EVENTS_TABLE))


def linked_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each site's pages from the links in edit summaries."""
    return networks.compute_page_rank(load(spark, data_dir, _EVENTS_TABLE))


def bot_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three weeks of labeled events, then score later and unlabeled events."""
    events_df = load(spark, data_dir, _EVENTS_TABLE)
    is_before_cutoff = F.col("ingested_at") < F.lit(_TRAINING_CUTOFF).cast(
        "timestamp_ntz"
    )
    is_training = is_before_cutoff & F.isnotnull("bot")
    scored_df = bots.score_bots(
        events_df.where(is_training), events_df.where(~is_training)
    )
    return scored_df.select(
        "server_name", "id", "user", "timestamp", "ingested_at", "bot", "score"
    )
