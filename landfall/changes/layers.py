"""Silver and gold tables of change events, updated incrementally one batch at a time.

Batch ids must be increasing, for example the bronze table's ``ingest_batch``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from landfall.changes.events import EVENT_READ_OPTIONS
from landfall.functions.expressions import all_present, quoted
from landfall.functions.lineage import INGESTED_AT, SOURCE_FILENAME
from landfall.functions.times import utc_date, seconds_to_utc_ntz
from landfall.operators.joins import lookup_join
from landfall.schema.model import INGEST_BATCH
from landfall.sinks.batch_table import BatchTable
from landfall.sinks.keyed_table import LAST_RUN, KeyedTable
from landfall.sinks.merge_table import SIGN, MergeTable, sum_aggregates
from landfall.sinks.tables import Lake
from landfall.streaming.folders import DEFAULT_FILES_PER_BATCH
from landfall.streaming.ingest import BatchCallback, FolderIngest, LoadedBatch

_CHANGE_KEY = ["site", "id"]
_DETAIL_COLUMNS = ["type", "title", "namespace", "comment", "user", "bot", "minor"]
_COUNT_COLUMNS = ["n_changes", "n_bot", "n_rows"]
_SITE_DAY_KEY = ["server_name", "event_date"]
_VERSION_COLUMNS = ["timestamp", *_DETAIL_COLUMNS, "arrived_at"]
_ARRIVAL_AGE_SQL = "TIMESTAMP_NTZ '1970-01-01' - arrived_at"
# Deduplication keeps the version with the smallest sort key, which is the latest arrival.
_DEDUP_ORDER_SQL = f"struct(arrived_at IS NULL, {_ARRIVAL_AGE_SQL}, {', '.join(map(quoted, _VERSION_COLUMNS))})"

# Commits the staged batch with the given id.
CommitCallback = Callable[[int], None]


class SilverChanges:
    """Changes deduplicated by site and id. Rows with a null key or timestamp are quarantined."""

    def __init__(self, spark: SparkSession, table: str, quarantine_table: str):
        aggregates = {
            name: f"min({_DEDUP_ORDER_SQL}).{quoted(name)}" for name in _VERSION_COLUMNS
        } | sum_aggregates("n_rows")
        self.table = MergeTable(spark, table, _CHANGE_KEY, aggregates)
        self.quarantine = BatchTable(spark, quarantine_table)

    def merge(
        self, events: DataFrame, batch_id: int, arrivals: DataFrame | None = None
    ) -> None:
        """Upsert one batch, taking all fields of each change from its latest-arriving version.

        Arrival time is ``ingested_at``, unless ``arrivals`` gives ``arrived_at`` per source file.
        """
        self.quarantine.append(
            _get_rejected_events(events).drop(INGEST_BATCH), batch_id
        )
        self.table.merge(_get_valid_changes(events, arrivals), batch_id)

    @contextmanager
    def staging(
        self, events: DataFrame, arrivals: DataFrame | None = None
    ) -> Iterator[tuple[CommitCallback, DataFrame]]:
        """Stage a merge per ``ingest_batch``, and yield a commit callback and the changelog."""

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            latest = F.min(F.expr(_DEDUP_ORDER_SQL)).over(window)
            latest_values = {
                name: latest[name] for name in ("timestamp", "user", "bot")
            }
            return latest_values | {"n_rows": F.sum("n_rows").over(window)}

        def commit(batch_id: int) -> None:
            self.quarantine.append(staged_rejects.batch(batch_id), batch_id)
            self.table.merge(staged_merges.batch(batch_id), batch_id)

        valid_df = _get_valid_changes(events, arrivals)
        with (
            self.quarantine.staging() as staged_rejects,
            self.table.staging(valid_df) as staged_merges,
        ):
            staged_rejects.write(_get_rejected_events(events))
            yield commit, self.table.changes_in(staged_merges, aggregate_over)

    def read(self) -> DataFrame:
        event_time = seconds_to_utc_ntz(F.col("timestamp")).alias("event_time")
        return self.table.read().select(*_CHANGE_KEY, event_time, *_DETAIL_COLUMNS)


class DailyChanges:
    """Daily counts per site of changes, bot changes, exact distinct editors and bronze rows.

    The counts are derived from silver, where a newer version can move a change to another day or
    user. Each batch therefore retracts the previous contribution of the changes it updates and adds
    their new contribution. Nothing else is recomputed.
    """

    def __init__(self, spark: SparkSession, table: str):
        day_key = ["site", "event_date"]
        is_active = "n_changes > 0"
        aggregates = sum_aggregates("n_changes", "n_bot", "n_editors", "n_rows")
        self._days = MergeTable(spark, table, day_key, aggregates, is_active)
        self._editors = MergeTable(
            spark,
            f"{table}_by_editor",
            [*day_key, "user"],
            sum_aggregates(*_COUNT_COLUMNS),
            is_active,
        )

    def follow(self, silver: SilverChanges, batch_id: int) -> None:
        """Apply the changelog of the batch most recently merged into ``silver``."""
        self._editors.merge(
            _aggregate_editor_deltas(silver.table.changes_of(batch_id)), batch_id
        )
        self._days.merge(
            _aggregate_daily_deltas(self._editors.changes_of(batch_id)), batch_id
        )

    @contextmanager
    def staging(self, changelog: DataFrame) -> Iterator[CommitCallback]:
        """Stage an update for each batch in silver's ``changelog``, and yield a commit callback."""

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {name: F.sum(name).over(window) for name in _COUNT_COLUMNS}

        def commit(batch_id: int) -> None:
            self._editors.merge(staged_editors.batch(batch_id), batch_id)
            self._days.merge(staged_days.batch(batch_id), batch_id)

        with (
            self._editors.staging(
                _aggregate_editor_deltas(changelog)
            ) as staged_editors,
            self._days.staging(
                _aggregate_daily_deltas(
                    self._editors.changes_in(staged_editors, aggregate_over)
                )
            ) as staged_days,
        ):
            yield commit

    def exists(self) -> bool:
        return self._days.exists()

    def read(self) -> DataFrame:
        return self._days.read()


class MedallionPipeline:
    """Processes a folder of event files through bronze, silver and gold, one batch at a time.

    A batch is marked complete only once it is in all three layers, and each layer's write is
    idempotent, so the job can recover from a failure at any point. ``arrivals`` has the columns
    ``file_path`` (relative) and ``arrived_at``.

    Small batches are staged together to share the Spark jobs that compute their silver and gold
    updates. They are still committed one at a time, to bronze, then silver, then gold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lake: Lake,
        state_dir: str,
        arrivals: DataFrame,
        max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    ):
        self.bronze = FolderIngest(
            spark,
            folder,
            lake.bronze("events"),
            state_dir,
            EVENT_READ_OPTIONS,
            max_files_per_batch,
        )
        self.silver = SilverChanges(
            spark, lake.silver("changes"), lake.silver("quarantine")
        )
        self.gold = DailyChanges(spark, lake.gold("daily_changes"))
        full_path = F.concat(F.lit(f"{self.bronze.folder}/"), "file_path")
        self._arrivals = arrivals.select(full_path.alias(SOURCE_FILENAME), "arrived_at")

    def run(self, after_silver: Callable[[LoadedBatch], None] | None = None) -> None:
        """Ingest pending files. ``after_silver`` can validate a batch before it reaches gold."""

        def process_batch(batch: LoadedBatch) -> None:
            self.silver.merge(
                self.bronze.table.read_batch(batch.id), batch.id, self._arrivals
            )
            if after_silver:
                after_silver(batch)
            self.gold.follow(self.silver, batch.id)

        @contextmanager
        def stage_batches(events: DataFrame) -> Iterator[BatchCallback]:
            def commit_staged_batch(batch: LoadedBatch) -> None:
                commit_silver(batch.id)
                if after_silver:
                    after_silver(batch)
                commit_gold(batch.id)

            with (
                self.silver.staging(events, self._arrivals) as (
                    commit_silver,
                    changelog,
                ),
                self.gold.staging(changelog) as commit_gold,
            ):
                yield commit_staged_batch

        self.bronze.run(process_batch, stage_batches)
        if not self.gold.exists():
            process_batch(LoadedBatch(id=0, n_files=0, n_rows=0))


class DailyActivity:
    """Daily counts per site of events, bot events and exact distinct editors.

    Distinct counts are not additive, so per-editor totals are stored in ``<table>_by_editor``. A
    batch recomputes only the site-days it contains events for, no matter how late they arrive.
    """

    def __init__(self, spark: SparkSession, table: str):
        self._days = KeyedTable(spark, table, _SITE_DAY_KEY, "event_date")
        self._editors = KeyedTable(
            spark, f"{table}_by_editor", [*_SITE_DAY_KEY, "user"], "event_date"
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        increments = events.where(all_present("server_name", "timestamp")).select(
            "server_name",
            utc_date(F.col("timestamp")).alias("event_date"),
            "user",
            F.lit(1).alias("n_events"),
            F.when(F.col("bot"), 1).otherwise(0).alias("n_bot"),
        )
        aggregates = {"n_events": F.sum("n_events"), "n_bot": F.sum("n_bot")}
        affected_dates = self._editors.accumulate(increments, batch_id, aggregates)
        self._days.upsert(
            self._editors.read_partitions(affected_dates)
            .groupBy(*_SITE_DAY_KEY)
            .agg(
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
                F.count("user").alias("n_editors"),
                F.max(LAST_RUN).cast("int").alias(LAST_RUN),
            )
            .where(F.col(LAST_RUN) == batch_id)
        )

    def read(self) -> DataFrame:
        return self._days.read().select(
            *_SITE_DAY_KEY, "n_events", "n_bot", "n_editors", LAST_RUN
        )


def _get_rejected_events(events: DataFrame) -> DataFrame:
    reason = (
        F.when(F.isnull("server_name"), "no_site")
        .when(F.isnull("id"), "no_id")
        .when(F.isnull("timestamp"), "no_timestamp")
    )
    return events.where(~_is_valid_event()).withColumn("reason", reason)


def _get_valid_changes(events: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    changes = events.where(_is_valid_event())
    if arrivals is None:
        changes = changes.withColumn("arrived_at", F.col(INGESTED_AT))
    else:
        changes = lookup_join(
            changes.drop("arrived_at"), arrivals, [SOURCE_FILENAME], "left"
        )
    return changes.withColumns(
        {"site": F.lower(F.trim("server_name")), "n_rows": F.lit(1)}
    )


def _is_valid_event() -> Column:
    return all_present("server_name", "id", "timestamp")


def _aggregate_editor_deltas(changelog: DataFrame) -> DataFrame:
    """Convert signed silver changelog rows into deltas for the daily per-editor counts."""
    sign = F.col(SIGN)
    delta_columns = {
        "event_date": utc_date(F.col("timestamp")),
        "n_changes": sign,
        "n_bot": F.when(F.col("bot"), sign).otherwise(0),
        "n_rows": sign * F.col("n_rows"),
    }
    return changelog.withColumns(delta_columns)


def _aggregate_daily_deltas(editor_changelog: DataFrame) -> DataFrame:
    """Convert signed per-editor changelog rows into deltas for the daily counts."""
    delta_columns = {name: F.col(SIGN) * F.col(name) for name in _COUNT_COLUMNS}
    return editor_changelog.withColumns(
        delta_columns | {"n_editors": F.nvl2("user", F.col(SIGN), F.lit(0))}
    )
