"""Tests for table and file sinks: overwrite, schema evolution, merge, export and compaction."""

import csv
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landfall import errors
from landfall.sinks import compaction, merge_table
from landfall.sinks.batch_table import BatchTable
from landfall.sinks.files import append_json, export_csv_shards, land_csv
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.merge_table import MergeTable, latest_row_aggregates, sum_aggregates
from landfall.sinks.tables import detach_table, overwrite_table, read_table
from landfall.sources.readers import read_export
from landfall.storage import Journal
from landfall.streaming.ingest import FolderIngest
from landfall.streaming.replay import ReplayStream
from landfall.streaming.runner import stream_to_table
from tests.support.compare import assert_same_rows


def test_overwrite_replaces_data_and_schema_unless_input_fails(spark, lake):
    table = lake.bronze("t")
    overwrite_table(spark.range(5), table)
    overwrite_table(spark.table(table).where("id < 2").toDF("n"), table)
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(
            spark.range(3).where(F.isnull(F.raise_error("made-up failure"))), table
        )
    assert_same_rows(read_table(spark, table).select("n"), [(0,), (1,)])


def test_missing_table_error_includes_table_name(spark, lake):
    with pytest.raises(errors.MissingTableError, match="nowhere"):
        read_table(spark, lake.gold("nowhere"))


def test_batch_table_adds_columns_but_rejects_type_changes(spark, lake):
    table = BatchTable(spark, lake.bronze("t"))
    table.append(spark.sql("SELECT 1 AS a"), 0)
    for _ in range(2):
        table.append(spark.sql("SELECT 'x' AS b"), 1)
    with pytest.raises(errors.SchemaConflictError):
        table.append(spark.sql("SELECT 'x' AS a"), 2)
    assert_same_rows(table.read(), [(1, None, 0), (None, "x", 1)])


def test_batch_table_rejects_existing_non_batch_table(spark, lake):
    overwrite_table(spark.range(1), lake.bronze("t"))
    with pytest.raises(errors.SchemaConflictError):
        BatchTable(spark, lake.bronze("t")).append(spark.range(1), 0)


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, value int, day int")

    table = KeyedTable(spark, lake.silver("t"), ["key", "day"], "day")
    table.upsert(make_df(("a", 1, 1), ("b", 1, 2), (None, 1, 2), ("c", 1, None)))
    unaffected_files = {path for path in table.read().inputFiles() if "day=1" in path}
    table.upsert(make_df((None, 2, 2), ("d", 2, None)))
    table.insert_missing(make_df(("b", 3, 2), ("e", 3, 2)))
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(),
        [
            ("a", 1, 1),
            ("b", 1, 2),
            (None, 2, 2),
            ("e", 3, 2),
            ("c", 1, None),
            ("d", 2, None),
        ],
    )


def test_insert_missing_uses_single_shuffle(spark, lake, monkeypatch, capsys):
    df = spark.range(12).selectExpr(
        "nullif(id % 4, 0) AS key", "'x' AS value", "id % 2 AS day"
    )
    table = KeyedTable(spark, lake.silver("t"), ["key"], "day")
    original_insert = KeyedTable._insert
    table.insert_missing(df.where("day = 0"))

    def explain_and_insert(self, missing_df, overwrite):
        missing_df.explain()
        original_insert(self, missing_df, overwrite)

    monkeypatch.setattr(KeyedTable, "_insert", explain_and_insert)
    table.insert_missing(df)
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        table.read(), [(None, "x", 0), (1, "x", 1), (2, "x", 0), (3, "x", 1)]
    )


def test_merge_is_idempotent_per_run_after_catalog_loss(spark, lake):
    df = spark.range(6).selectExpr("nullif(id % 3, 0) AS key", "1 AS n")
    for run_id in (0, 1, 1, 0):
        MergeTable(spark, lake.gold("t"), ["key"], sum_aggregates("n")).merge(
            df, run_id
        )
        spark.sql(f"DROP VIEW {lake.gold('t')}")
        detach_table(spark, lake.gold("t_parts"))
    table = MergeTable(spark, lake.gold("t"), ["key"], sum_aggregates("n"))
    assert_same_rows(table.read(), [(None, 4), (1, 4), (2, 4)])
    assert_same_rows(
        table.changes_of(1).where("key IS NULL"), [(None, -1, 2), (None, 1, 4)]
    )


def test_small_merge_writes_only_delta_until_compaction_is_due(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(merge_table, "_MERGES_BETWEEN_FOLDS", 1)
    table = MergeTable(
        spark, lake.gold("t"), ["id"], latest_row_aggregates("n"), live="n IS NOT NULL"
    )
    table.merge(spark.range(5000).withColumn("n", F.lit(1)))
    base_files = set(spark.table(lake.gold("t_parts")).inputFiles())
    table.merge(spark.range(50).withColumn("n", F.when(F.col("id") > 0, 2)))
    parts_df = spark.table(lake.gold("t_parts"))
    assert base_files < set(parts_df.inputFiles()) and parts_df.count() == 5050
    assert_same_rows(table.read().groupBy("n").count(), [(1, 4950), (2, 49)])

    table.merge(spark.range(10, 5010).withColumn("n", F.lit(3)))
    assert spark.table(lake.gold("t_parts")).count() == 5050 + 5000 + 5010
    assert_same_rows(table.read().groupBy("n").count(), [(2, 9), (3, 5000)])


def test_merge_that_fails_before_commit_has_no_effect(spark, lake, monkeypatch):
    df = spark.sql("SELECT 'a' AS key, 1 AS n")
    table = MergeTable(spark, lake.gold("t"), ["key"], sum_aggregates("n"))
    table.merge(df, 0)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Journal, "add")
        table.merge(df, 1)
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(df, 1)
    assert_same_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("n_rows", [3, 200, 2_345, 200_000])
def test_csv_shards_are_balanced_and_overwrite_previous_export(spark, tmp_path, n_rows):
    export_csv_shards(spark.range(50).toDF("earlier"), str(tmp_path), 2)
    listing_df = export_csv_shards(
        spark.range(n_rows, numPartitions=2), str(tmp_path), 20
    )
    shards = [
        list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.glob("*.csv")
    ]
    row_counts = [len(shard) - 1 for shard in shards]
    assert all(shard[0] == ["id"] for shard in shards) and sum(row_counts) == n_rows
    assert (
        listing_df.count() == len(shards) == min(n_rows, 20)
        and max(row_counts) - min(row_counts) <= 1
    )


def test_csv_export_round_trips(spark, tmp_path):
    schema = """
        `a "b", c` string, x double, at timestamp, local timestamp_ntz, day date,
        price decimal(30,10), parts array<struct<n: int>>
    """
    timestamp = datetime(1999, 12, 31, 23, 59, 59, 123456)
    rows = [
        (
            ' "\r\n\\N,',
            math.nan,
            timestamp,
            timestamp,
            date(1, 1, 1),
            Decimal("1e-10"),
            [(1,), (None,)],
        ),
        ("", -math.inf, None, None, None, None, []),
        (None,) * 7,
    ]
    df = spark.createDataFrame(rows, schema)
    export_csv_shards(df, str(tmp_path), 2)
    assert_same_rows(read_export(spark, str(tmp_path), df.schema), df)


def test_land_csv_does_not_overwrite_existing_delivery(spark, tmp_path):
    nullable_df = spark.createDataFrame([(None,), (1,)], "n int")
    land_csv(nullable_df, str(tmp_path), "first")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        land_csv(nullable_df, str(tmp_path), "first")
    assert_same_rows(read_export(spark, str(tmp_path), nullable_df.schema), nullable_df)


def test_append_json_adds_files_and_skips_empty_input(spark, tmp_path):
    folder = tmp_path / "events"
    assert not append_json(spark.range(0), str(folder)) and not folder.exists()
    assert append_json(spark.range(1), str(folder)) and append_json(
        spark.range(2), str(folder)
    )
    assert_same_rows(spark.read.json(str(folder)), [(0,), (0,), (1,)])


@pytest.fixture
def fragmented(spark, lake):
    day_expr = (
        "CASE WHEN id % 50 > 0 THEN date_add(DATE '2025-01-01', int(id % 2)) END AS day"
    )
    df = spark.range(6000, numPartitions=4).selectExpr(
        "sha2(string(id), 256) AS text", day_expr
    )
    df.write.option("maxRecordsPerFile", 100).saveAsTable(lake.bronze("t"))
    return lake.bronze("t"), df


def test_compaction_applies_target_file_size_per_date(spark, fragmented):
    table, expected_df = fragmented
    compaction.compact_table(spark, table, F.col("day"), file_bytes=80_000)
    assert_same_rows(spark.table(table), expected_df)
    layout = compaction.build_layout_report(spark.table(table), F.col("day")).collect()
    assert sorted(row.n_files for row in layout) == [1, 3, 3]
    assert len(spark.table(table).inputFiles()) == 7


def test_compaction_preserves_table_on_row_count_mismatch(
    spark, fragmented, monkeypatch
):
    table, expected_df = fragmented
    monkeypatch.setattr(compaction, "_arrange", lambda df, *_: df.limit(10))
    with pytest.raises(errors.RowCountMismatchError):
        compaction.compact_table(spark, table, F.col("day"))
    assert_same_rows(spark.table(table), expected_df)


def test_ingest_resumes_after_compaction(spark, lake, land, tmp_path):
    def fail_on_last_batch(batch):
        if batch.id == 5:
            raise OSError("made-up outage")

    folder = land({f"{n}.csv": f"n\n{n}\n" for n in range(6)})
    table = lake.bronze("t")
    ingest = FolderIngest(
        spark, folder, table, str(tmp_path / "state"), max_files_per_batch=1
    )
    with pytest.raises(OSError):
        ingest.run(fail_on_last_batch)
    compaction.compact_table(spark, table, F.lit(date(2025, 1, 1)))
    assert len(ingest.read().inputFiles()) == 2

    detach_table(spark, table)
    land({"6.csv": "n,more\n6,x\n"})
    assert [batch.id for batch in ingest.run()] == [5, 6]
    assert_same_rows(ingest.read().select("n"), zip(range(7)))


def test_compaction_rejects_unsupported_tables(spark, lake, tmp_path):
    df = spark.sql("SELECT 1 AS n, current_date() AS day")
    df.write.partitionBy("day").saveAsTable(lake.bronze("by_day"))
    overwrite_table(df, lake.bronze("orc"), "orc")
    replay = ReplayStream(df, str(tmp_path / "inbox"))
    replay.deliver(df)
    streaming_table = lake.bronze("streamed")
    checkpoint = str(tmp_path / "checkpoint")
    stream_to_table(
        replay.stream, streaming_table, checkpoint, available_now=True
    ).awaitTermination()
    for table in ("by_day", "orc", "streamed"):
        with pytest.raises(errors.SchemaConflictError):
            compaction.compact_table(spark, lake.bronze(table), F.col("day"))
