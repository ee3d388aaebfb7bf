"""Tests for the physical plan optimizations that keep reports efficient on large inputs."""

import pytest

from landfall.plans import activity, feeds, reports
from landfall.schema.model import ReadOptions
from landfall.sources.files import FileContents
from landfall.sources.readers import read_hinted


@pytest.fixture
def explain(spark, data, capsys):
    def get_physical_plan(plan):
        plan(spark, data.folder).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain(reports.entity_by_year)
    assert "EqualTo(entity,Poland)" in plan and "GreaterThanOrEqual(year,2010)" in plan
    assert (
        "ReadSchema: struct<entity:string,year:bigint,emissions_total_per_capita:double>"
        in plan
    )


def test_top_entities_avoids_global_sort(explain):
    assert "TakeOrderedAndProject" in explain(reports.top_entities)


@pytest.mark.parametrize("plan", [feeds.first_events, activity.top_pages_per_site])
def test_group_limit_is_applied_before_shuffle(explain, plan):
    assert ", Partial" in explain(plan)


@pytest.mark.parametrize("plan", [feeds.parse_events, feeds.capture_health])
def test_event_decoding_does_not_use_python_udfs(explain, plan):
    assert "Python" not in explain(plan)


def test_csv_record_is_split_once_not_per_column(spark, land, capsys):
    files = FileContents.of_folder(spark, land({"a.csv": "a,b"}), "csv")
    read_hinted(files, ReadOptions("csv", "a long, b string")).explain("formatted")
    plan = capsys.readouterr().out
    (plan_node,) = [line for line in plan.splitlines() if "split(record" in line]
    before_split, _ = plan_node.split("split(record")
    assert "lambdafunction" not in before_split
    assert "Exchange" not in plan
