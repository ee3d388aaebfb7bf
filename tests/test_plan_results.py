"""Tests that each deterministic plan matches its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from landfall.cli import discover_plans
from tests.support import expected
from tests.support.compare import assert_same_rows

PLANS = discover_plans()


def get_plan_sql(name):
    module = f"{PLANS[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Yield a future of (columns, rows) for each selected plan, keyed by plan name.

    Plans spend most of their time waiting, so several run concurrently.
    """

    def run_plan(name):
        result_df = PLANS[name](spark, data.folder)
        return result_df.columns, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    plan_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in PLANS if get_plan_sql(name)])
def test_plan_matches_reference_sql(results, data, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = data.sql(get_plan_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", [name for name in PLANS if hasattr(expected, name)])
def test_plan_matches_brute_force(results, data, name):
    _, rows = results[name].result()
    assert_same_rows(rows, getattr(expected, name)(data))
