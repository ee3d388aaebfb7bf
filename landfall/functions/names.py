"""Normalize names from source files into safe, unique column names."""

import re
from collections.abc import Iterable
from enum import Enum
from functools import cache
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import let

# Matches runs of underscores and characters that table formats reject or that need quoting in SQL.
_SEPARATOR_PATTERN = r"[ \t\n,;{}()=./_-]+"
UNNAMED_PREFIX = "unnamed_col_"


def clean_name(name: str) -> str:
    """Collapse separators to single underscores and trim them from both ends. May return ``""``."""
    return re.sub(_SEPARATOR_PATTERN, "_", name).strip("_")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first unused name among ``name``, ``name_2``, ``name_3`` ..., ignoring case."""
    used_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def clean_names(names: Iterable[str]) -> list[str]:
    """Clean all names in a header. Empty names get a positional name; duplicates get a suffix."""
    cleaned: list[str] = []
    for position, name in enumerate(names):
        cleaned.append(
            make_unique_name(clean_name(name) or f"{UNNAMED_PREFIX}{position}", cleaned)
        )
    return cleaned


def clean_header(names: Column) -> Column:
    """The rule of ``clean_names`` for an ``array<string>`` column, one header per row."""

    def clean(name: Column, position: Column) -> Column:
        cleaned = F.btrim(F.regexp_replace(name, _SEPARATOR_PATTERN, "_"), F.lit("_"))
        return F.when(cleaned != "", cleaned).otherwise(_default_column_name(position))

    return _deduplicate_names(F.transform(names, clean))


def _default_column_name(position: Column) -> Column:
    return F.concat(F.lit(UNNAMED_PREFIX), position.cast("string"))


def _deduplicate_names(names: Column) -> Column:
    def append_unique(used_names: Column, name: Column) -> Column:
        def is_unused(candidate: Column) -> Column:
            return ~F.exists(
                used_names, lambda used: F.lower(used) == F.lower(candidate)
            )

        candidates = F.transform(
            used_names,
            lambda _, index: F.concat_ws("_", name, (index + 2).cast("string")),
        )
        unique_name = F.when(is_unused(name), name).otherwise(
            F.filter(candidates, is_unused)[0]
        )
        return F.concat(used_names, F.array(unique_name))

    return F.aggregate(names, F.array().cast("array<string>"), append_unique)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of a batch or streaming DataFrame to its cleaned name."""
    return df.toDF(*clean_names(df.columns))


class NameMatch(Enum):
    """Strategy for matching column names across files. Names match when their *keys* are equal."""

    EXACT = "exact"
    IGNORE_CASE = "ignore_case"
    CLEANED = "cleaned"
    NAMED_ONLY = "named_only"

    def key(self, name: str) -> str:
        if self is NameMatch.EXACT:
            return name
        return (clean_name(name) if self is NameMatch.CLEANED else name).lower()

    def with_keys(self, headers: DataFrame) -> DataFrame:
        """Add a ``keys`` array parallel to ``names``. A name with a null key matches no column.

        ``IGNORE_CASE`` replaces empty and duplicate names with positional names; ``NAMED_ONLY``
        gives them a null key instead. ``CLEANED`` replaces all names with cleaned ones, which are
        always non-empty and unique.
        """
        if self is NameMatch.EXACT:
            return headers.withColumn("keys", F.col("names"))
        if self is NameMatch.NAMED_ONLY:
            return headers.withColumn("keys", _lowercase_first_occurrences())
        names = (
            clean_header(F.col("names"))
            if self is NameMatch.CLEANED
            else _resolve_header_names()
        )
        lowercase_names = F.transform("names", lambda name: F.lower(name))
        return headers.withColumn("names", names).withColumn("keys", lowercase_names)


@cache
def _resolve_header_names() -> Column:
    def fill_default_names(keys: Column) -> Column:
        filled = F.transform(
            "names", lambda name, i: F.nvl2(keys[i], name, _default_column_name(i))
        )
        return F.when(F.exists(keys, F.isnull), _deduplicate_names(filled)).otherwise(
            F.col("names")
        )

    return let(_lowercase_first_occurrences(), fill_default_names)


@cache
def _lowercase_first_occurrences() -> Column:
    def nullify_empty_and_duplicates(keys: Column) -> Column:
        return F.transform(
            keys,
            lambda key, i: F.when((key != "") & (F.array_position(keys, key) > i), key),
        )

    return let(
        F.transform("names", lambda name: F.lower(name)), nullify_empty_and_duplicates
    )
