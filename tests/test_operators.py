"""Tests for the general-purpose operators, with a focus on skewed keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators.components import connected_components
from landfall.operators.joins import HOT_KEY_ROWS_SETTING, HotKeys, broadcast_if_small
from landfall.operators.profiling import profile_table
from landfall.operators.sequences import with_sequence_columns
from landfall.plans import activity, downloads, layers, reports, streams
from landfall.plans.activity_sql import EDITOR_SESSIONS
from landfall.plans.layers_sql import EMISSIONS_QUALITY_GATE
from landfall.plans.reports_sql import TOP_ENTITIES_PER_YEAR
from landfall.plans.streams_sql import STREAM_NEW_PAGE_FOLLOWUPS
from landfall.session import repartition_by_row_count, materialize, temporary_setting
from landfall.sinks.tables import overwrite_table
from tests.support import expected
from tests.support.compare import assert_same_rows


@pytest.fixture
def keys_are_hot_early(spark):
    with temporary_setting(spark, HOT_KEY_ROWS_SETTING, "10"):
        yield


@pytest.mark.usefixtures("keys_are_hot_early")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_spreads_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 600, 0, nullif(id, 700)) AS key"
    )
    lookup_df = spark.range(0, 800, 2).selectExpr("id AS key", "-id AS value")
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        joined_df = HotKeys.measure(skewed_df, ["key"]).join(skewed_df, lookup_df, how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(
                n
                for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 300
        )


@pytest.mark.usefixtures("keys_are_hot_early")
@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (reports.top_entities_per_year, TOP_ENTITIES_PER_YEAR),
        (layers.emissions_quality_gate, EMISSIONS_QUALITY_GATE),
        (activity.editor_sessions, EDITOR_SESSIONS),
        (streams.stream_new_page_followups, STREAM_NEW_PAGE_FOLLOWUPS),
        (activity.linked_page_rank, None),
        (downloads.emissions_revision_history, None),
    ],
    ids=lambda value: getattr(value, "__name__", "result"),
)
def test_salting_does_not_change_results(spark, data, plan, sql):
    expected_rows = data.sql(sql)[1] if sql else getattr(expected, plan.__name__)(data)
    assert_same_rows(plan(spark, data.folder), expected_rows)


@pytest.mark.usefixtures("keys_are_hot_early")
def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600)), (7, 7)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    star = [*range(501, 600), 999]
    assert_same_rows(
        components_df, [(n, 0) for n in range(1, 100)] + [(n, 500) for n in star]
    )


def test_with_sequence_columns_matches_plain_window_functions(spark):
    df = spark.range(500).where("hash(id) % 3 = 0").selectExpr("id", "id % 2 AS key")
    condition = F.col("id") % 5 == 0
    window = Window.partitionBy("key").orderBy("id")
    assert_same_rows(
        with_sequence_columns(df, ["key"], "id", F.expr("id DIV 7"), condition),
        df.select("*", F.lead("id").over(window), F.count_if(condition).over(window)),
    )


def test_broadcasts_only_below_size_threshold(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, max_bytes=100) is df
    assert broadcast_if_small(df, max_bytes=10_000) is not df


def test_narrow_table_file_count_depends_on_rows_not_input_partitions(spark):
    df = spark.range(1000, numPartitions=40)
    materialized_df = materialize(df, n_rows=1000)
    assert len(materialized_df.inputFiles()) == 1
    assert_same_rows(materialized_df, df)
    assert materialize(df.limit(0), n_rows=0).collect() == []
    assert repartition_by_row_count(df, n_rows=10**9).rdd.getNumPartitions() >= 250


def test_profiles_empty_table_with_nested_columns(spark, lake):
    overwrite_table(
        spark.range(0).selectExpr("id AS `a.b`", "map(id, id) AS m"), lake.bronze("t")
    )
    assert_same_rows(
        profile_table(spark, lake.bronze("t")),
        [("a.b", 1, "bigint", 0, 0, 0), ("m", 2, "map<bigint,bigint>", 0, 0, 0)],
    )


def test_profile_counts_are_exact_without_expand_operator(spark, lake, capsys):
    nan = float("nan")
    rows = [("", "", 0.0), ("a", None, -0.0), ("a", None, nan), (None, None, nan)]
    overwrite_table(
        spark.createDataFrame(rows, "a string, b string, c double"), lake.bronze("t")
    )
    profile_df = profile_table(spark, lake.bronze("t"))
    profile_df.explain()
    assert "Expand" not in capsys.readouterr().out
    assert_same_rows(
        profile_df.drop("position", "data_type"),
        [("a", 4, 1, 2), ("b", 4, 3, 1), ("c", 4, 0, 2)],
    )
