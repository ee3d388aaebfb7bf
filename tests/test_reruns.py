"""Tests that jobs which maintain a table are idempotent and recover from interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from landfall.changes import streams
from landfall.changes.events import EVENT_READ_OPTIONS
from landfall.changes.layers import DailyActivity, MedallionPipeline, SilverChanges
from landfall.changes.rescue import repair_table
from landfall.emissions import snapshots
from landfall.emissions.deliveries import DeliveryFolder, SilverEmissions, build_layers
from landfall.emissions.retraction import RetractableDeliveries
from landfall.emissions.revisions import RevisionHistory
from landfall.emissions.sectors import FlattenedDeliveries
from landfall.errors import MissingCheckpointError
from landfall.plans import layers_sql, streams_sql
from landfall.plans.workspace import LATE_RUN, interrupt, load
from landfall.sources.listing import list_files
from landfall.streaming.ingest import FolderIngest
from landfall.streaming.replay import ReplayStream, split_by_time
from tests.support import expected
from tests.support.compare import assert_same_rows

HEADER = "Entity,Year,CO₂ emissions (t/person)\n"


@pytest.fixture
def loads(spark, data):
    return split_by_time(
        load(spark, data.folder, "wiki_changes"), "ingested_at", [LATE_RUN]
    )


def list_file_arrivals(spark, folder):
    return list_files(spark, folder).withColumnRenamed("modified_at", "arrived_at")


def test_snapshot_loads_are_idempotent_and_record_failures(spark, data, lake):
    log_df = load(spark, data.folder, "web_responses")
    csv_downloads, metadata_downloads = (
        snapshots.get_logged_downloads(log_df, kind) for kind in ("csv", "metadata")
    )
    for _ in range(2):
        emissions_df = snapshots.load_emissions(csv_downloads, lake.bronze("e"))
        metadata_df = snapshots.load_metadata(metadata_downloads, lake.bronze("m"))
    assert_same_rows(emissions_df, expected.emissions_snapshot_load(data))
    assert_same_rows(metadata_df, expected.metadata_snapshot_load(data))

    _, expected_failed_urls = data.sql("""
        SELECT url FROM web_responses WHERE kind = 'csv' GROUP BY url
        HAVING last(coalesce(status, 400) ORDER BY fetched_at, fetch_id) >= 400
    """)
    assert_same_rows(
        spark.table(lake.bronze("e_failures")).select("url"), expected_failed_urls
    )
    n_valid = len(expected.capture_json(data))
    assert (
        spark.table(lake.bronze("m_failures")).count()
        == metadata_downloads.count() - n_valid
    )


def test_revision_history_skips_already_applied_snapshots(spark, data, lake):
    downloads_df = snapshots.get_logged_downloads(
        load(spark, data.folder, "web_responses"), "csv"
    )
    earlier_df, _ = split_by_time(downloads_df, "fetched_at", [LATE_RUN])
    for batch_df in (earlier_df, downloads_df, earlier_df):
        history = RevisionHistory(spark, lake.silver("history"))
        history.apply(batch_df)
    assert_same_rows(history.read(), expected.emissions_revision_history(data))


def test_silver_and_gold_merges_are_idempotent(spark, data, lake, loads):
    silver = SilverChanges(spark, lake.silver("changes"), lake.silver("quarantine"))
    gold = DailyActivity(spark, lake.gold("days"))
    for run_id in (0, 1, 0):
        silver.merge(loads[run_id], run_id)
        gold.merge(loads[run_id], run_id)
    assert_same_rows(silver.read(), data.sql(layers_sql.EVENTS_SILVER_MERGE)[1])
    n_rejected = sum(
        None in (e.server_name, e.id, e.timestamp) for e in data.wiki_changes
    )
    assert silver.quarantine.read().where(F.isnotnull("reason")).count() == n_rejected
    expected_daily_rows = data.sql(layers_sql.GOLD_DAILY_ACTIVITY_MERGE)[1]
    assert_same_rows(
        gold.read().drop("last_run"), [row[:-1] for row in expected_daily_rows]
    )


def test_silver_and_gold_merge_each_bronze_batch_incrementally(
    spark, lake, land, tmp_path
):
    bronze = FolderIngest(
        spark, land({}), lake.bronze("t"), str(tmp_path / "state"), EVENT_READ_OPTIONS
    )
    silver = SilverChanges(spark, lake.silver("changes"), lake.silver("quarantine"))
    gold = DailyActivity(spark, lake.gold("days"))

    def merge_downstream(batch):
        silver.merge(bronze.table.read_batch(batch.id), batch.id)
        gold.merge(bronze.table.read_batch(batch.id), batch.id)

    event_template = '{"server_name":"s","id":1,"timestamp":0,"user":"%s"}\n{"%s":1}'
    for user in ("a", "b"):
        land({f"{user}.json": event_template % (user, user)})
        bronze.run(on_batch=merge_downstream)
    assert_same_rows(silver.read().select("id", "user"), [(1, "b")])
    assert_same_rows(
        silver.quarantine.read().select("a", "b"), [("1", None), (None, "1")]
    )
    assert_same_rows(gold.read().select("n_events", "n_editors"), [(2, 2)])


def test_merge_new_files_is_idempotent_after_checkpoint_loss(
    spark, lake, land, tmp_path
):
    folder = land({"1.csv": f"{HEADER}A,2020,2\nB,2020,3\n"})
    silver = SilverEmissions(spark, lake.silver("emissions"))
    silver.seed(
        spark.sql(
            "SELECT 'A' AS entity, 2020L AS year, 5D AS emissions_total_per_capita"
        )
    )
    for state_dir in ("first", "forgotten"):
        silver.merge_new_files(
            folder, str(tmp_path / state_dir), list_file_arrivals(spark, folder)
        )
    assert_same_rows(
        silver.read(),
        [("A", 2020, 2.0, "1.csv", "updated"), ("B", 2020, 3.0, "1.csv", "inserted")],
    )


def test_build_layers_is_idempotent(spark, lake, land, tmp_path):
    folder = land({"1.csv": f"{HEADER}A,2020,2\nA,2021,4\nA,1999,9\n"})
    deliveries = [
        DeliveryFolder("agency", folder, "csv", list_file_arrivals(spark, folder))
    ]
    for _ in range(2):
        gold_df = build_layers(spark, deliveries, lake, str(tmp_path / "state"))
    assert_same_rows(gold_df, [("A", 2, 3.0, 4.0)])
    assert spark.table(lake.bronze("agency")).count() == 3
    assert spark.table(lake.silver("emissions")).count() == 3


def test_gold_reflects_event_date_update_after_crash_recovery(
    spark, lake, land, tmp_path
):
    event_template = '{"server_name":"s","id":%d,"timestamp":%d,"user":"%s"}\n'
    folder = land(
        {
            "1.json": event_template % (1, 0, "a")
            + event_template % (2, 86400, "b")
            + "broken"
        }
    )

    def make_pipeline():
        arrivals_df = spark.range(1, 3).selectExpr(
            "id || '.json' AS file_path",
            "make_timestamp_ntz(2025, 1, id, 0, 0, 0) AS arrived_at",
        )
        return MedallionPipeline(
            spark, folder, lake, str(tmp_path / "state"), arrivals_df
        )

    make_pipeline().run()
    land({"2.json": event_template % (1, 86400, "b") + "{}"})
    with pytest.raises(InterruptedError):
        make_pipeline().run(after_silver=interrupt)
    make_pipeline().run()
    make_pipeline().run()
    pipeline = make_pipeline()
    assert_same_rows(pipeline.gold.read(), [("s", date(1970, 1, 2), 2, 0, 1, 3)])
    assert (
        pipeline.bronze.read().count(),
        pipeline.silver.quarantine.read().count(),
    ) == (5, 2)


def test_staged_batches_are_applied_to_each_layer_in_order(
    spark, lake, land, tmp_path, monkeypatch
):
    event_template = '{"server_name":"s","id":%d,"timestamp":%d,"user":"%s"}\n'
    events = [(1, 0, "a"), (2, 0, "a"), (1, 86400, "b"), None, (1, 0, "c"), (2, 0, "c")]
    folder = land(
        {
            f"{n}.json": event_template % event if event else "{}"
            for n, event in enumerate(events)
        }
    )
    arrivals_df = spark.range(6).selectExpr(
        "id || '.json' AS file_path",
        "make_timestamp_ntz(2025, 1, 1, id, 0, 0) AS arrived_at",
    )
    individually_merged_ids = []
    gold_before_batch = {}
    original_merge = SilverChanges.merge
    monkeypatch.setattr(
        SilverChanges,
        "merge",
        lambda *args: individually_merged_ids.append(args[2]) or original_merge(*args),
    )

    def make_pipeline():
        return MedallionPipeline(
            spark, folder, lake, str(tmp_path / "state"), arrivals_df, 1
        )

    def capture_gold_rows(batch):
        gold_before_batch[batch.id] = [
            (r.event_date.day, *r[2:]) for r in sorted(gold.read().collect())
        ]

    with pytest.raises(InterruptedError):
        make_pipeline().run(
            after_silver=lambda batch: batch.id == 1 and interrupt(batch)
        )
    pipeline = make_pipeline()
    gold = pipeline.gold
    pipeline.run(after_silver=capture_gold_rows)
    rows_after_date_update = [(1, 1, 0, 1, 1), (2, 1, 0, 1, 2)]
    assert gold_before_batch == {
        1: [(1, 1, 0, 1, 1)],
        2: [(1, 2, 0, 1, 2)],
        3: rows_after_date_update,
        4: rows_after_date_update,
        5: [(1, 2, 0, 2, 4)],
    }
    assert_same_rows(gold.read(), [("s", date(1970, 1, 1), 2, 0, 1, 5)])
    assert_same_rows(pipeline.silver.quarantine.read().select("ingest_batch"), [(3,)])
    assert individually_merged_ids == [1]


def test_withdrawn_files_stay_excluded_across_reruns(spark, lake, land, tmp_path):
    def make_job():
        folder = land({})
        state_dir = str(tmp_path / "state")
        return RetractableDeliveries(
            spark, folder, lake, state_dir, list_file_arrivals(spark, folder)
        )

    land({"1.csv": f"{HEADER}A,2020,1\n", "2.csv": f"{HEADER}A,2020,2\nB,2020,2\n"})
    make_job().load()
    land({"3.csv": f"{HEADER}A,2020,3\n"})
    make_job().load()
    bad_files_df = spark.range(2, 5).selectExpr("id || '.csv' AS file_path")
    make_job().withdraw(bad_files_df)
    land({"4.csv": f"{HEADER}A,2020,4\n"})
    deliveries = make_job()
    deliveries.load()
    files_before = set(deliveries.read().inputFiles())
    deliveries.withdraw(bad_files_df)
    assert (
        set(deliveries.read().inputFiles()) == files_before
        and deliveries.read().count() == 1
    )
    assert_same_rows(
        deliveries.silver.read().drop("arrived_at"), [("A", 2020, "1.csv", 1.0)]
    )
    assert_same_rows(
        deliveries.withdrawn.read(), [("2.csv", 2), ("3.csv", 1), ("4.csv", 0)]
    )


def test_flattened_tables_join_correctly_after_crash_recovery(
    spark, lake, land, tmp_path, monkeypatch
):
    line = '{"Entity":"A","tags":["x",null,1],"by-sector":[7,{"sector":"s"}]}\n'
    deliveries = FlattenedDeliveries(
        spark, land({"1.json": line * 2}), lake, str(tmp_path / "state")
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(deliveries.sectors, "append", None)
        deliveries.load()
    deliveries.load()
    deliveries.load()
    joined_df = deliveries.emissions_by_sector().select(
        "entity", "n_tags", "position", "sector"
    )
    assert_same_rows(joined_df, [("A", 2, 1, "s")] * 2)


def test_repair_rewrites_only_affected_batches_and_is_idempotent(
    spark, lake, land, tmp_path
):
    ingest = FolderIngest(
        spark, land({}), lake.bronze("t"), str(tmp_path / "state"), EVENT_READ_OPTIONS
    )
    for index, line in enumerate(
        ['{"id":1,"bot":"maybe"}', '{"id":"2.0","bot":"No","minor":"?"}']
    ):
        land({f"{index}.json": line})
        ingest.run()
    files_before = set(ingest.read().inputFiles())
    repair_table(spark, ingest.table.name)
    files_after = set(ingest.read().inputFiles())
    repair_table(spark, ingest.table.name)
    assert (
        len(files_before & files_after) == 1
        and set(ingest.read().inputFiles()) == files_after
    )
    assert_same_rows(
        ingest.read().select("id", "bot", "_rescued_data"),
        [(1, None, '{"bot":"maybe"}'), (2, False, '{"minor":"?"}')],
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.follow_activity_counts, streams_sql.STREAM_ACTIVITY_COUNTS),
        (streams.follow_distinct_events, streams_sql.STREAM_DEDUP_EVENTS),
        (streams.follow_page_state, streams_sql.STREAM_PAGE_STATE_UPSERT),
        (streams.follow_edit_bursts, streams_sql.STREAM_EDIT_BURSTS),
        (streams.follow_new_page_edits, streams_sql.STREAM_NEW_PAGE_FOLLOWUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "result"),
)
def test_replayed_uncommitted_batch_is_applied_exactly_once(
    spark, data, lake, loads, tmp_path, job, sql
):
    replay = ReplayStream(loads[0], str(tmp_path / "inbox"))
    checkpoint = tmp_path / "checkpoint"
    for events_df in loads:
        replay.deliver(events_df)
        job(replay.stream, lake.gold("t"), str(checkpoint))
    for last_commit_file in checkpoint.glob("commits/*1*"):
        last_commit_file.unlink()
    assert_same_rows(
        job(replay.stream, lake.gold("t"), str(checkpoint)), data.sql(sql)[1]
    )
    with pytest.raises(MissingCheckpointError):
        job(replay.stream, lake.gold("t"), str(tmp_path / "another checkpoint"))


def test_hourly_counts_evict_windows_older_than_watermark(spark, lake, tmp_path):
    def make_events(*hours):
        rows = [("site", False, int(hour * 3600)) for hour in hours]
        return spark.createDataFrame(
            rows, "server_name string, bot boolean, timestamp long"
        )

    replay = ReplayStream(make_events(), str(tmp_path / "inbox"))
    checkpoint = str(tmp_path / "checkpoint")
    for events_df in (make_events(1, 9.5, 10.5), make_events(1, 9.5)):
        replay.deliver(events_df)
        counts_df = streams.follow_hourly_activity(
            replay.stream, lake.gold("t"), checkpoint
        )
    hourly_df = counts_df.selectExpr("hour_start DIV 3600", "n_events")
    assert_same_rows(hourly_df, [(1, 1), (9, 2), (10, 1)])
    assert spark.read.format("statestore").load(checkpoint).count() == 2


def test_silver_processes_backlog_in_single_merge_after_crash(
    spark, lake, land, tmp_path, monkeypatch
):
    folder = land({f"{n}.csv": f"{HEADER}A,2020,{n}\nB,202{n},{n}\n" for n in range(3)})
    state_dir = str(tmp_path / "state")
    arrivals_df = list_file_arrivals(spark, folder)
    job = RetractableDeliveries(spark, folder, lake, state_dir, arrivals_df)
    merge_calls, original_merge = [], job.silver.merge
    monkeypatch.setattr(job, "_max_files_per_batch", 1)
    monkeypatch.setattr(job.silver, "merge", None)
    with pytest.raises(TypeError):
        job.load()
    monkeypatch.setattr(
        job.silver,
        "merge",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    job.load()
    job.load()
    assert len(merge_calls) == 1
    assert_same_rows(
        job.silver.read().select("entity", "year", "emissions"),
        [("A", 2020, 2.0), ("B", 2020, 0.0), ("B", 2021, 1.0), ("B", 2022, 2.0)],
    )
