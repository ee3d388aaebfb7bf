"""Strict conversion of strings to typed values.

Spark's built-in casts are lenient: they trim whitespace and accept ``yes`` as true and ``1d`` as a
number. To avoid silently coercing raw data, these conversions return null for anything but the
standard format of a type. They never raise on invalid input.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input.

    Written as a range check to allow predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)


def as_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_number(text: Column) -> Column:
    """Parse an integer of any size, with optional fraction and exponent, as a finite double."""
    return F.when(
        text.rlike(_NUMBER_PATTERN), _null_if_not_finite(text.try_cast("double"))
    )


def as_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return F.when(text == "true", True).when(text == "false", False)


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-mm-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def as_type(text: Column, data_type: DataType) -> Column:
    """Convert ``text`` to the given scalar type."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return as_boolean(text)
        case DateType():
            return as_date(text)
        case IntegralType():
            return as_integer(text).try_cast(data_type)
        case DecimalType():
            return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
        case FractionalType():
            return F.when(
                text.rlike(_NUMBER_PATTERN),
                _null_if_not_finite(text.try_cast(data_type)),
            )
        case _:
            return text.try_cast(data_type)


def _null_if_not_finite(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)
