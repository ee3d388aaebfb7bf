"""Tests for folder ingestion: checkpointing, schema evolution, rescued data and recovery.

Malformed input is synthetic.
"""

import json
import os
import time
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from landfall import errors
from landfall.schema import evolution
from landfall.schema.model import ReadOptions
from landfall.session import temporary_setting
from landfall.sinks import tables
from landfall.sinks.batch_table import BatchTable
from landfall.sinks.compaction import compact_table
from landfall.sources import files as file_sources
from landfall.sources import listing
from landfall.sources.files import FileContents
from landfall.sources.listing import detect_format
from landfall.storage import StoragePath
from landfall.streaming import folders
from landfall.streaming.folders import FolderWatcher
from landfall.streaming.ingest import BRONZE_READ_OPTIONS, FolderIngest
from landfall.streaming.redelivery import DeduplicatingIngest
from tests.support.compare import assert_same_rows

AS_TEXT = ReadOptions()
INFERRED = ReadOptions(infer_types=True)


@pytest.fixture
def ingest(spark, lake, land, tmp_path):
    """Return a factory for fresh FolderIngest instances, so only persisted state carries over."""

    def make_ingest(options=AS_TEXT, state="state", **kwargs):
        state_dir = str(tmp_path / state)
        return FolderIngest(
            spark, land({}), lake.bronze("t"), state_dir, options, **kwargs
        )

    return make_ingest


def test_columns_resolve_by_name_and_new_columns_are_null_for_existing_rows(
    ingest, land
):
    land({"1.csv": "a,b\n1,2\n", "2.csv": "B,a\n4,3\n"})
    ingest().run()
    land({"late.csv/part [1].csv": "c,a\n6,5\n"})
    assert [(batch.id, batch.n_files, batch.n_rows) for batch in ingest().run()] == [
        (1, 1, 1)
    ]
    assert ingest().run() == []
    assert_same_rows(
        ingest().read().select("a", "b", "c", "ingest_batch"),
        [("1", "2", None, 0), ("3", "4", None, 0), ("5", None, "6", 1)],
    )


def test_bronze_has_sanitized_names_inferred_types_and_lineage(ingest, land):
    folder = land({"a b.csv": "Unit price,load_date,\n1.5,2025-01-31,true\n"})
    bronze = ingest(BRONZE_READ_OPTIONS)
    bronze.run()
    assert bronze.read().dtypes == [
        ("Unit_price", "double"),
        ("load_date_2", "date"),
        ("unnamed_col_2", "boolean"),
        ("source_filename", "string"),
        ("ingestion_timestamp", "timestamp_ntz"),
        ("load_date", "date"),
        ("_rescued_data", "string"),
        ("ingest_batch", "bigint"),
    ]
    assert bronze.read().first().source_filename == f"file:{folder}/a b.csv"


def test_infers_types_from_full_backlog_and_rescues_later_mismatches(ingest, land):
    land({"1.csv": "n\n1\n", "2.csv": "n\n2\n", "3.csv": "n\n2.5\n"})
    assert [
        batch.n_files for batch in ingest(INFERRED, max_files_per_batch=2).run()
    ] == [2, 1]
    # A new file must be ingested even if its modification time is decades old.
    os.utime(f"{land({'4.csv': 'n\nn/a\n'})}/4.csv", (1, 1))
    ingest(INFERRED).run()
    assert_same_rows(
        ingest().read().select("n", "_rescued_data"),
        [(1.0, None), (2.0, None), (2.5, None), (None, '{"n":"n/a"}')],
    )


def test_evolves_structs_and_rescues_nested_mismatches_by_path(ingest, land):
    land({"1.json": '{"id":1,"info":{"a":1},"parts":[{"x":1}]}'})
    ingest(INFERRED).run()
    land(
        {
            "2.json": '{"id":2,"info":{"a":"?", "b":{"c":true}},"parts":[{"y":"z"}]}\n{"info":7}'
        }
    )
    ingest(INFERRED).run()
    assert_same_rows(
        ingest().read().select("id", "info", "parts", "_rescued_data"),
        [
            (1, Row(a=1, b=None), [Row(x=1, y=None)], None),
            (2, Row(a=None, b=Row(c=True)), [Row(x=None, y="z")], '{"info>a":"?"}'),
            (None, None, None, '{"info":"7"}'),
        ],
    )


@pytest.mark.parametrize("depth", [6, 20])
def test_types_are_inferred_at_any_depth(ingest, land, depth):
    land({"1.json": '{"a":[' * depth + "1" + "]}" * depth})
    ingest(INFERRED).run()
    leaf_df = ingest().read().selectExpr(".".join(["a[0]"] * depth))
    assert leaf_df.dtypes[0][1] == "bigint" and leaf_df.first()[0] == 1


def test_rescues_field_missing_from_hinted_map_value_type(ingest, land):
    land({"1.json": '{"m":{"k":{"a":1,"b":2}}}'})
    ingest(replace(INFERRED, hints="m map<string,struct<a:bigint>>")).run()
    assert tuple(ingest().read().first()) == ({"k": Row(a=1)}, '{"m>k>b":"2"}', 0)


def test_hinted_nested_fields_are_cast_like_top_level_columns(ingest, land):
    values = {
        "d": "2024-02-29",
        "t": "2024-02-29 01:02:03.000004",
        "p": "1.25",
        "f": 0.5,
        "b": 300,
    }
    land({"1.json": json.dumps({"o": values})})
    hints = "o struct<d: date, t: timestamp_ntz, p: decimal(4,2), f: float, b: tinyint>"
    ingest(ReadOptions(hints=hints)).run()
    expected = (
        date(2024, 2, 29),
        datetime(2024, 2, 29, 1, 2, 3, 4),
        Decimal("1.25"),
        0.5,
        None,
    )
    assert tuple(ingest().read().first()) == (expected, '{"o>b":"300"}', 0)


def test_keeps_unnamed_and_duplicate_columns_in_any_table_format(ingest, land):
    land({"1.csv": "a,,A,unnamed_col_1\n1,2,3,4\n"})
    ingest(table_format="orc").run()
    df = ingest().read()
    assert df.columns[:4] == ["a", "unnamed_col_1", "unnamed_col_2", "unnamed_col_1_2"]
    assert df.first()[:4] == ("1", "2", "3", "4") and df.inputFiles()[0].endswith(
        ".orc"
    )
    with pytest.raises(errors.SchemaConflictError):
        ingest().run()


def test_applies_schema_hints_for_scalar_map_and_missing_columns(ingest, land):
    land({"1.csv": 'small,price,counts\n1,1.25,"{""a"":1}"\n300,x,[1]\n'})
    job = ingest(
        ReadOptions(
            hints="small tinyint, price decimal(5,2), counts map<string,int>, absent date"
        )
    )
    job.run()
    assert_same_rows(
        job.read().drop("ingest_batch"),
        [
            (1, 1.25, {"a": 1}, None, None),
            (None, None, None, None, '{"price":"x","small":"300","counts":"[1]"}'),
        ],
    )


def test_invalid_utf8_does_not_affect_other_values(ingest, land):
    land({"1.json": b'{"a":"x\xffy"}\n{"a":"z"}\n'})
    ingest().run()
    assert_same_rows(
        ingest().read().select("a"), [("x\N{REPLACEMENT CHARACTER}y",), ("z",)]
    )


def test_run_without_files_creates_empty_table_for_later_runs(ingest, land):
    options = ReadOptions("json", "id long, info struct<a: long>", infer_types=True)
    assert ingest(options).run() == []
    assert ingest().read().columns[:2] == ["id", "info"]
    land({"1.json": '{"info":{"b":2}}'})
    ingest(options).run()
    assert ingest().read().first().info == Row(a=None, b=2)


@pytest.mark.parametrize("failing_step", ["write", "register", "publish"])
def test_ingests_exactly_once_after_crash_at_any_step(
    ingest, land, monkeypatch, failing_step
):
    land({f"{n}.csv": f"n,only_{n}\n{n},x\n" for n in range(3)})
    original_step = getattr(BatchTable, failing_step)
    completed_batches = []

    def run_step_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        if completed_batches:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(BatchTable, failing_step, run_step_then_fail)
        ingest(max_files_per_batch=1).run(on_batch=completed_batches.append)
    assert [batch.id for batch in ingest().run()] == [1, 2]
    assert_same_rows(ingest().read().select("n"), [("0",), ("1",), ("2",)])


def test_reregisters_table_missing_from_catalog(spark, ingest, land):
    land({"1.csv": "a\n1\n"})
    ingest().run()
    spark.sql(f"DROP TABLE {ingest().table.name}")
    with pytest.raises(errors.MissingCheckpointError):
        ingest(state="other").run()
    ingest().run()
    assert_same_rows(ingest().read().select("a"), [("1",)])


def test_rejects_config_that_conflicts_with_persisted_state(ingest, land):
    land({"1.csv": "a\n1\n"})
    ingest().run()
    with pytest.raises(errors.MissingCheckpointError):
        ingest(state="other").run()
    for overrides in (
        {"hints": "a long"},
        {"clean_names": True},
        {"file_format": "json"},
    ):
        with pytest.raises(errors.SchemaConflictError):
            ingest(replace(AS_TEXT, **overrides)).run()
    assert ingest().read().count() == 1


def test_high_cardinality_json_keys_do_not_block_later_files(ingest, land, monkeypatch):
    monkeypatch.setattr(evolution, "MAX_NAMES", 5)
    by_user = {f"user {n}": str(n) for n in range(6)}
    records = {
        "1.json": by_user,
        "2.json": {"edits": by_user},
        "3.json": {"info": {"n": 1}},
    }
    land({name: json.dumps(record) for name, record in records.items()})
    ingest(INFERRED, max_files_per_batch=1).run()
    assert_same_rows(
        ingest().read().selectExpr("edits['user 5']", "info.n", "_rescued_data"),
        [
            (None, None, json.dumps(by_user, separators=",:")),
            ("5", None, None),
            (None, 1, None),
        ],
    )


def test_large_backlog_is_split_into_full_batches(spark, land, tmp_path):
    folder = land({f"{n}.csv": "a" for n in range(3003)})
    FolderWatcher(spark, folder, "csv", str(tmp_path / "progress"), 3).queue_new_files()
    manifests = [
        path.read_text().splitlines() for path in tmp_path.glob("progress/**/part-*")
    ]
    assert list(map(len, manifests)) == [3] * 1001
    assert len({line for manifest in manifests for line in manifest}) == 3003


def test_late_file_with_old_mtime_does_not_reopen_ingested_files(
    ingest, land, monkeypatch
):
    land({f"{n}.csv": "a\n1\n" for n in range(5)})
    ingest(INFERRED).run()
    folder = land({"late 1.csv": "b\n1\n", "late 2.csv": "b\n1.5\n"})
    os.utime(f"{folder}/late 1.csv", (1, 1))
    opened = set()
    of_entries = FileContents.of_entries

    def spy(spark, entries):
        opened.update(os.path.basename(entry.path) for entry in entries)
        return of_entries(spark, entries)

    monkeypatch.setattr(FileContents, "of_entries", spy)
    monkeypatch.delattr(FileContents, "of_folder")
    ingest(INFERRED, max_files_per_batch=1).run()
    assert (
        opened == {"late 1.csv", "late 2.csv"}
        and ("b", "double") in ingest().read().dtypes
    )


def test_poll_without_new_files_does_not_read_manifests(ingest, land, monkeypatch):
    land({"1.csv": "a\n1\n"})
    ingest().run()
    monkeypatch.delattr(FolderWatcher, "_read_queue")
    assert ingest().run() == []


def test_listing_paginates_flat_folders_and_distributes_subfolders(
    spark, land, monkeypatch
):
    names = [f"{n}.csv" for n in range(25)] + [
        f"{n}/{m}/_x" for n in range(6) for m in range(6)
    ]
    folder = land(dict.fromkeys(names, "a"))
    roots = [pa.record_batch({"file_path": [""]})]
    assert (
        max(
            map(
                len,
                listing._iter_listing_batches(
                    roots, Path(folder).as_uri(), (), page_entries=4
                ),
            )
        )
        == 4
    )
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 4)
    assert_same_rows(listing.list_files(spark, folder).select("file_path"), zip(names))


def test_ingests_from_storage_that_executors_cannot_list(ingest, land, monkeypatch):
    land({"1.csv": "a\n1\n", "_hidden/2.csv": "a\n2\n"})
    ingest().run()
    monkeypatch.setattr(listing, "_tasks_can_list", lambda root: False)
    land({"day 2/3.csv": "a\n3\n"})
    ingest().run()
    assert_same_rows(ingest().read().select("a"), [("1",), ("3",)])


def test_continuous_ingest_picks_up_new_files_and_columns(ingest, land):
    land({"1.csv": "a\n1\n"})
    stream = ingest().start(interval_seconds=0.1)
    try:
        assert not stream.catch_up(timeout=0)
        assert stream.catch_up(timeout=120)
        land({"2.csv": "b\n2\n"})
        deadline = time.monotonic() + 120
        while ingest().read().count() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        stream.stop()
    assert_same_rows(ingest().read().select("a", "b"), [("1", None), (None, "2")])
    assert not stream.query.isActive and stream.query.exception() is None


def test_deduplication_keeps_file_with_earliest_mtime(spark, lake, land, tmp_path):
    folder = land({"a.csv": "n\n1\n", "b.csv": "n\n1\n", "c.csv": "n\n1\n2\n"})
    os.utime(f"{folder}/b.csv", (1, 1))
    table = lake.bronze("t")
    state_dir = str(tmp_path / "state")
    ledger = lake.bronze("ledger")
    job = DeduplicatingIngest(
        spark, folder, table, state_dir, ledger, max_files_per_batch=1
    )
    job.run()
    loaded_df = job.read().selectExpr("right(source_filename, 5)", "n")
    assert_same_rows(loaded_df, [("b.csv", 1), ("c.csv", 1), ("c.csv", 2)])


@pytest.mark.parametrize("content", ["", "x"])
@pytest.mark.parametrize(
    ("files", "outcome"),
    [
        (["a.txt", "b.json"], "json"),
        (["b.json", "a.csv"], "csv"),
        (["at=12:30/a.csv"], "csv"),
        (["a.csv/part.json", "_state/a.csv"], "json"),
        (["a.CSV", "a.csv.gz", ".a.csv"], errors.UnsupportedFormatError),
        ([], errors.EmptyFolderError),
    ],
)
def test_format_detection(spark, land, files, content, outcome):
    folder = land(dict.fromkeys(files, content))
    if isinstance(outcome, str):
        assert detect_format(spark, folder) == outcome
    else:
        with pytest.raises(outcome):
            detect_format(spark, folder)


def test_small_batches_share_one_write_but_are_published_individually(
    ingest, land, monkeypatch
):
    contents = ["a\n1\n", "a\n", "A,b\n2,x\n3,y\n", "a\n4\n", "c,b\n5,z\n"]
    land({f"{n}.csv": text for n, text in enumerate(contents)})
    writes, seen, write = [], [], FolderIngest._write
    monkeypatch.setattr(
        FolderIngest, "_write", lambda *args: writes.append(1) or write(*args)
    )
    job = ingest(max_files_per_batch=1)
    job.run(lambda batch: seen.append((batch.id, batch.n_rows, job.read().count())))
    assert (
        seen == [(0, 1, 1), (1, 0, 1), (2, 2, 3), (3, 1, 4), (4, 1, 5)]
        and len(writes) == 1
    )
    assert [(c.key, c.since_batch) for c in job.schema().columns] == [
        ("a", 0),
        ("b", 2),
        ("c", 4),
    ]


def test_crash_hides_staged_batches_and_resumes_from_failed_batch(
    spark, ingest, land, tmp_path
):
    land({f"{n}.json": f'{{"n":{n}}}' for n in range(6)})

    def fail_on_batch_2(batch):
        if batch.id == 2:
            raise OSError("made-up outage")

    with pytest.raises(OSError, match="outage"):
        ingest(max_files_per_batch=1).run(fail_on_batch_2)
    spark.sql(f"DROP TABLE {ingest().table.name}")
    assert ingest().read().count() == 3
    assert [batch.id for batch in ingest().run()] == [2, 3, 4, 5]
    assert_same_rows(
        ingest().read().select("n", "ingest_batch"), [(str(n), n) for n in range(6)]
    )
    assert len(list(tmp_path.glob("state/progress/checkpoint/commits/[0-9]*"))) == 1
    assert not list(tmp_path.glob("tables/**/_scratch-*"))


def test_executors_open_listed_files_without_relisting(ingest, land, monkeypatch):
    land({"1.csv": "n\n1\n", "day 2/é+[2].csv": "n\n2.5\n"})
    monkeypatch.delattr(file_sources, "_scan")
    ingest(INFERRED).run()
    assert_same_rows(ingest().read().select("n"), [(1.0,), (2.5,)])


def test_staged_batches_refresh_table_metadata_only_after_location_change(
    spark, ingest, land, monkeypatch
):
    land({f"{n}.csv": f"n\n{n}\n" for n in range(6)})
    job = ingest(max_files_per_batch=1)
    calls = []
    call_counts = []
    describe = tables.describe_table
    monkeypatch.setattr(
        tables, "describe_table", lambda *args: calls.append(1) or describe(*args)
    )

    def on_batch(batch):
        if batch.id == 1:
            compact_table(spark, job.table.name, F.lit(date(2025, 1, 1)))
        call_counts.append(len(calls))

    job.run(on_batch)
    assert call_counts[2] == call_counts[5]
    assert_same_rows(
        job.read().select("n", "ingest_batch"), [(str(n), n) for n in range(6)]
    )


def test_manifest_listing_does_not_launch_one_task_per_manifest(spark, land, tmp_path):
    sc, task_counts = spark.sparkContext, []
    folder = land({f"{n}.csv": "a" for n in range(3 * sc.defaultParallelism)})

    def record_task_counts(batch):
        if batch.id == 0:
            tracker = sc.statusTracker()
            jobs = tracker.getJobIdsForGroup(sc.getLocalProperty("spark.jobGroup.id"))
            stages = [
                stage for job in jobs for stage in tracker.getJobInfo(job).stageIds
            ]
            task_counts.extend(tracker.getStageInfo(stage).numTasks for stage in stages)

    with temporary_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "1"
    ):
        FolderWatcher(spark, folder, "csv", str(tmp_path / "progress"), 1).drain(
            record_task_counts
        )
    assert max(task_counts) <= sc.defaultParallelism + 1


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_type_inference_collects_backlog_only_when_falling_back_to_spark_readers(
    spark, ingest, land, monkeypatch, tasks_can_open
):
    land(
        {
            "1.csv": "a,b\n1,1\n",
            "é/2.csv": "a,b\n2.5,2\n",
            "é/3.csv": "a,b\n" + "3,x\n" * 9,
        }
    )
    if tasks_can_open:
        monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    else:
        monkeypatch.setattr(StoragePath, "opens_with_pyarrow", lambda _: False)
    with temporary_setting(spark, file_sources.WHOLE_FILE_BYTES_SETTING, "20"):
        ingest(INFERRED, max_files_per_batch=1).run()
    assert_same_rows(
        ingest().read().select("a", "b"), [(1.0, "1"), (2.5, "2")] + [(3.0, "x")] * 9
    )


def test_batches_adding_string_columns_are_read_together(ingest, land, monkeypatch):
    land({f"{n}.json": json.dumps({name: n}) for n, name in enumerate("aabc")})
    files_per_read = []
    of_entries = FileContents.of_entries

    def spy(spark, entries):
        files_per_read.append(len(entries))
        return of_entries(spark, entries)

    monkeypatch.setattr(FileContents, "of_entries", spy)
    job = ingest(max_files_per_batch=1)
    job.run()
    assert files_per_read == [4]
    assert [(c.key, c.since_batch) for c in job.schema().columns] == [
        ("a", 0),
        ("b", 2),
        ("c", 3),
    ]


def test_single_batch_does_not_collect_paths_to_driver(
    spark, ingest, land, monkeypatch
):
    land({f"{n}.csv": f"n\n{n}\n" for n in range(20)})
    df_class, collected = type(spark.range(0)), []
    collect = df_class.collect

    def spy(df):
        collected.append(collect(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", spy)
    assert [
        (batch.n_files, batch.n_rows) for batch in ingest(BRONZE_READ_OPTIONS).run()
    ] == [(20, 20)]
    assert max(map(len, collected)) == 1


def test_incremental_poll_does_not_broadcast_known_paths(
    spark, land, tmp_path, monkeypatch, capsys
):
    watcher = FolderWatcher(
        spark, land({"1.csv": "a"}), "csv", str(tmp_path / "progress")
    )
    watcher.queue_new_files()
    land({"2.csv": "a"})
    names, checkpointed = [], folders.checkpointed
    monkeypatch.setattr(
        folders, "checkpointed", lambda df: df.explain() or checkpointed(df)
    )
    watcher.drain(
        lambda batch: names.append([Path(entry.path).name for entry in batch.entries])
    )
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
    assert names == [["1.csv"], ["2.csv"]]


def test_incremental_run_infers_new_column_types_without_collecting_backlog(
    spark, ingest, land, monkeypatch
):
    land({"1.csv": "a\n1\n"})
    ingest(INFERRED).run()
    land({"2.csv": "a\nx\n", "3.csv": "b\n1\n", "4.csv": "b\n1.5\n"})
    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", None)
    ingest(INFERRED, max_files_per_batch=1).run()
    schema = [
        (c.key, c.data_type.simpleString(), c.since_batch)
        for c in ingest().schema().columns
    ]
    assert schema == [("a", "bigint", 0), ("b", "double", 2)]
