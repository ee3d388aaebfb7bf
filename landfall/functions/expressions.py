"""Helpers for composing column expressions."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as struct field access."""
    return F.col(quoted(name))


def all_present(*names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, names))


def isin_null_safe(name: str, values: Sequence[object]) -> Column:
    """Like ``isin``, but a None in ``values`` matches null."""
    matches = F.col(name).isin([value for value in values if value is not None])
    return matches | F.isnull(name) if None in values else matches


def string_array_literal(values: Sequence[str]) -> Column:
    """A constant ``array<string>``, which keeps its type when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def array_join_or_null(values: Column, separator: str) -> Column:
    """Join the non-null elements of an array into a string, or return null if there are none."""
    non_null_values = F.array_compact(values)
    return F.when(F.size(non_null_values) > 0, F.array_join(non_null_values, separator))


def strip_delimiters(text: Column) -> Column:
    """Strip the enclosing quotes or brackets. Slices bytes to avoid decoding the string."""
    return F.substring(text.cast("binary"), F.lit(2), F.octet_length(text) - 2).cast(
        "string"
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_bom(text: Column) -> Column:
    """Strip a leading byte-order mark from a file's contents, as Spark's line reader does."""
    without_bom = F.substr(text.cast("binary"), F.lit(4)).cast("string")
    return F.when(text.startswith("\N{BYTE ORDER MARK}"), without_bom).otherwise(text)
