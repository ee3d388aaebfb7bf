"""UTC arithmetic on Unix seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range of SQL timestamps.
MIN_UNIX_SECONDS = -62_135_596_800
MAX_UNIX_SECONDS = 253_402_300_799

# Unix seconds of 2100-01-01T00:00:00Z.
_MAX_PARTITION_SECONDS = 4_102_444_800


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(period_seconds)))


def period_number(seconds: Column, period_length: int) -> Column:
    """Floor-divide ``seconds`` by ``period_length``. Exact over the full 64-bit range."""
    truncated = F.call_function("div", seconds, F.lit(period_length))
    return truncated - (seconds % period_length < 0).cast("int")


def seconds_to_utc_ntz(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC ``TIMESTAMP_NTZ``, or null outside the years 1 to 9999."""
    return F.timestamp_add("SECOND", _null_if_out_of_range(seconds), _epoch())


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def utc_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date, or null outside the years 1 to 9999."""
    return F.date_from_unix_date(
        period_number(_null_if_out_of_range(seconds), SECONDS_PER_DAY).cast("int")
    )


def unix_seconds(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to Unix seconds, rounding down."""
    return period_number(
        F.timestamp_diff("MICROSECOND", _epoch(), timestamp_ntz), 1_000_000
    )


def partition_date(seconds: Column) -> Column:
    """Return an event's partition date, clamped between 1970-01-01 and 2100-01-01.

    Null timestamps map to 1970-01-01.
    """
    return utc_date(
        F.least(F.greatest(seconds, F.lit(0)), F.lit(_MAX_PARTITION_SECONDS))
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS), seconds)
