"""Lineage columns that record each row's source file and UTC ingestion time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from landfall.functions.paths import input_file_path
from landfall.functions.times import timestamp_to_utc_ntz

SOURCE_FILENAME = "source_filename"
INGESTION_TIMESTAMP = "ingestion_timestamp"
INGESTED_AT = "ingested_at"
LOAD_DATE = "load_date"

LINEAGE_TYPES = {
    SOURCE_FILENAME: StringType(),
    INGESTION_TIMESTAMP: TimestampNTZType(),
    INGESTED_AT: TimestampNTZType(),
    LOAD_DATE: DateType(),
}
ALL_LINEAGE_COLUMNS = (SOURCE_FILENAME, INGESTION_TIMESTAMP, LOAD_DATE)


def lineage_column(name: str, source_file: Column) -> Column:
    """Build the lineage column ``name`` for rows read from ``source_file``."""
    if name == SOURCE_FILENAME:
        return source_file.alias(name)
    return (
        timestamp_to_utc_ntz(F.current_timestamp())
        .cast(LINEAGE_TYPES[name])
        .alias(name)
    )


def with_source_file(df: DataFrame, name: str = SOURCE_FILENAME) -> DataFrame:
    """Add each row's full source file path to a file-based batch or streaming DataFrame."""
    return df.withColumn(name, input_file_path())


def with_ingest_time(
    df: DataFrame,
    time_column: str = INGESTED_AT,
    date_column: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Add the processing time and optionally its date. Pass ``now`` to override it in backfills."""
    ingest_time = timestamp_to_utc_ntz(
        F.current_timestamp() if now is None else F.lit(now)
    )
    timestamped_df = df.withColumn(time_column, ingest_time)
    return (
        timestamped_df.withColumn(date_column, ingest_time.cast("date"))
        if date_column
        else timestamped_df
    )
