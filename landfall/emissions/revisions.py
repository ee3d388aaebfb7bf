"""Track changes between successive downloads (*snapshots*) of a dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.emissions.panel import MEASURE_COLUMN
from landfall.emissions.snapshots import parse_csv_downloads
from landfall.functions.times import SECONDS_PER_HOUR, period_number, unix_seconds
from landfall.operators.joins import HotKeys
from landfall.operators.ranking import top_n_per_group
from landfall.operators.sequences import with_sequence_columns
from landfall.session import checkpointed
from landfall.sinks.merge_table import MergeTable, latest_row_aggregates

_HISTORY_KEY = ["url", "entity", "year"]
_HISTORY_SCHEMA = """
    url string, entity string, year bigint, version int, emissions double,
    valid_from timestamp_ntz, valid_to timestamp_ntz, from_fetch_id bigint, to_fetch_id bigint
"""


def diff_latest_snapshots(downloads: DataFrame) -> DataFrame:
    """Return the records added, removed or changed between each URL's two latest snapshots."""
    latest_two = top_n_per_group(
        _get_successful_snapshots(downloads), ["url"], [F.desc("snapshot")], 2
    )
    snapshot_pairs = latest_two.withColumn(
        "n", F.expr("count(*) OVER (PARTITION BY url)")
    ).where("n = 2")
    records = _records(snapshot_pairs, "url", "place").withColumn(
        "is_new", F.col("place") == 1
    )
    return _diff_records(records, _HISTORY_KEY)


class RevisionHistory:
    """SCD Type 2 table of emissions values per URL, entity and year.

    A version is valid from the snapshot that introduced it until the one that changed or removed
    it. The table tracks its own progress: snapshots up to a URL's last change are skipped, so
    replays are idempotent. Each URL's snapshots must be applied in chronological order.
    """

    def __init__(self, spark: SparkSession, table: str):
        empty_df = spark.createDataFrame([], _HISTORY_SCHEMA).limit(0)
        keys = [*_HISTORY_KEY, "version"]
        self._table = MergeTable(
            spark, table, keys, latest_row_aggregates(*empty_df.drop(*keys).columns)
        )
        if not self._table.exists():
            self._table.merge(empty_df)

    def read(self) -> DataFrame:
        return self._table.read().select(
            *_HISTORY_KEY, "version", "emissions", "valid_from", "valid_to"
        )

    def apply(self, downloads: DataFrame) -> None:
        """Apply any number of new snapshots, closing outdated versions and inserting new ones."""
        urls = checkpointed(
            _get_successful_snapshots(downloads).select("url").distinct()
        )
        history = checkpointed(self._table.read_matching(urls)).withColumns(
            {
                "opened": _make_snapshot_key("valid_from", "from_fetch_id"),
                "closed": F.when(
                    F.isnotnull("valid_to"),
                    _make_snapshot_key("valid_to", "to_fetch_id"),
                ),
            }
        )
        changes = checkpointed(
            _diff_unapplied_snapshots(history, _get_successful_snapshots(downloads))
        )
        self._table.merge(_build_scd2_versions(history, changes))


def _make_snapshot_key(fetched_at_column: str, fetch_id_column: str) -> Column:
    """Build a struct key that identifies a snapshot and sorts chronologically."""
    return F.struct(
        F.col(fetched_at_column).alias("fetched_at"),
        F.col(fetch_id_column).alias("fetch_id"),
    )


def _snapshot_hour() -> Column:
    return period_number(unix_seconds(F.col("snapshot.fetched_at")), SECONDS_PER_HOUR)


def _get_successful_snapshots(downloads: DataFrame) -> DataFrame:
    return downloads.where(F.col("outcome") == "ok").select(
        "url", _make_snapshot_key("fetched_at", "fetch_id").alias("snapshot"), "body"
    )


def _records(snapshots: DataFrame, *passthrough_columns: str) -> DataFrame:
    return (
        parse_csv_downloads(snapshots, F.struct(*passthrough_columns))
        .select("origin.*", "entity", "year", F.col(MEASURE_COLUMN).alias("emissions"))
        .where(F.isnotnull("entity") & F.isnotnull("year"))
    )


def _diff_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """Diff the ``is_new`` records against the rest, using each side's maximum value per key."""
    is_new = F.col("is_new")
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(F.bool_and(~is_new), "removed")
        .otherwise("changed")
    )
    diff_df = records.groupBy(*keys).agg(
        change_type.alias("change"),
        F.max(F.when(~is_new, F.col("emissions"))).alias("old_value"),
        F.max(F.when(is_new, F.col("emissions"))).alias("new_value"),
    )
    is_unchanged = F.col("old_value").eqNullSafe(F.col("new_value"))
    return diff_df.where((F.col("change") != "changed") | ~is_unchanged)


def _diff_unapplied_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Diff each unapplied snapshot against the preceding state."""
    last_applied = checkpointed(
        history.groupBy("url").agg(
            F.max(F.greatest("opened", "closed")).alias("applied")
        )
    )
    pending = (
        HotKeys.measure(snapshots, ["url"])
        .join(snapshots.drop("body"), last_applied, "left")
        .where(F.isnull("applied") | (F.col("snapshot") > F.col("applied")))
    )
    ordered = checkpointed(
        with_sequence_columns(pending, ["url"], "snapshot", _snapshot_hour())
    )

    # Emit each record twice: as the new value for its snapshot and the old value for the next.
    stacked_records = (
        _records(
            snapshots.join(ordered, ["url", "snapshot"]),
            "url",
            "snapshot",
            "next_position",
        )
        .selectExpr(
            *_HISTORY_KEY,
            "emissions",
            "stack(2, snapshot, true, next_position, false) AS (at, is_new)",
        )
        .withColumnRenamed("at", "snapshot")
        .where(F.isnotnull("snapshot"))
    )
    # Current versions supply the old values for each URL's first pending snapshot.
    current_versions = history.where(F.isnull("valid_to")).select(
        *_HISTORY_KEY, "emissions"
    )
    first_pending = ordered.where(F.col("ordinal") == 1).select("url", "snapshot")
    baseline = HotKeys.measure(current_versions, ["url"]).join(
        current_versions, first_pending
    )
    all_records = stacked_records.unionByName(
        baseline.withColumn("is_new", F.lit(False))
    )
    return _diff_records(all_records, [*_HISTORY_KEY, "snapshot"])


def _build_scd2_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Rebuild all versions of the changed keys from their existing and new change events."""
    existing_events = history.join(
        changes.select(*_HISTORY_KEY).distinct(), _HISTORY_KEY, "left_semi"
    ).selectExpr(
        *_HISTORY_KEY,
        "stack(2, opened, true, emissions, closed, false, null) AS (snapshot, opens, value)",
    )
    new_events = changes.select(
        *_HISTORY_KEY, "snapshot", F.col("change") != "removed", "new_value"
    )
    events = checkpointed(
        existing_events.where(F.isnotnull("snapshot"))
        .union(new_events)
        .groupBy(*_HISTORY_KEY, "snapshot")
        .agg(F.bool_or("opens").alias("opens"), F.max("value").alias("emissions"))
    )
    return (
        with_sequence_columns(
            events, _HISTORY_KEY, "snapshot", _snapshot_hour(), counted=F.col("opens")
        )
        .where("opens")
        .select(
            *_HISTORY_KEY,
            F.col("ordinal").cast("int").alias("version"),
            "emissions",
            F.col("snapshot.fetched_at").alias("valid_from"),
            F.col("next_position.fetched_at").alias("valid_to"),
            F.col("snapshot.fetch_id").alias("from_fetch_id"),
            F.col("next_position.fetch_id").alias("to_fetch_id"),
        )
    )
