"""Helpers for order-insensitive row comparison."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} is not {expected_row!r} (among {len(actual)} and {len(expected)} rows)"
    assert actual[len(expected) :] == expected[len(actual) :]


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so rounding differences cannot misalign two results."""
    non_floats = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return non_floats, floats


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted and isinstance(found, bool) == isinstance(wanted, bool)
