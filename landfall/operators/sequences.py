"""Order-dependent operators that avoid skew by not windowing over an entire group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.times import period_number
from landfall.session import checkpointed

_SEQUENCE_BUCKET_SIZE = 2**16


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    bucket: Column,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``next_position`` (the next position in the group) and ``ordinal`` (a running count).

    Computes ``lead`` and a running ``count`` in two stages: within each bucket of a group, and
    across one summary row per bucket. ``bucket`` must be non-decreasing in ``position_col``, and
    keys must not be null. If ``counted`` is given, ``ordinal`` counts only the rows matching that
    condition. ``df`` is read twice.
    """
    increment = F.lit(1) if counted is None else counted.cast("int")
    bucketed_df = df.withColumn("_stretch", bucket)

    group_window = Window.partitionBy(*keys).orderBy("_stretch")
    bucket_summary_df = (
        bucketed_df.groupBy(*keys, "_stretch")
        .agg(F.min(position_col).alias("_first"), F.sum(increment).alias("_count"))
        .select(
            *keys,
            "_stretch",
            F.lead("_first").over(group_window).alias("_following"),
            (F.sum("_count").over(group_window) - F.col("_count")).alias("_before"),
        )
    )

    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(position_col)
    return bucketed_df.join(bucket_summary_df, [*keys, "_stretch"]).select(
        *df.columns,
        F.coalesce(F.lead(position_col).over(bucket_window), "_following").alias(
            "next_position"
        ),
        (F.col("_before") + F.sum(increment).over(bucket_window)).alias("ordinal"),
    )


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 0-based row numbers in the current order, checkpointed to keep them stable."""
    id_columns = {
        "_task": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = checkpointed(df.withColumns(id_columns))
    # IDs are consecutive within a partition, so one offset per partition removes the gaps.
    offsets = [0] * indexed_df.rdd.getNumPartitions()
    n_preceding = 0
    partition_stats_df = indexed_df.groupBy("_task").agg(
        F.min(output_col), F.count("*")
    )
    for partition_id, first_id, n_rows in sorted(partition_stats_df.collect()):
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_task")]
    return indexed_df.withColumn(output_col, F.col(output_col) + offset).drop("_task")


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the ranges of integers missing between each group's min and max ``sequence_col``."""
    distinct_df = checkpointed(df.select(*keys, sequence_col).distinct())
    value = F.col(sequence_col)
    next_value = F.col("next_position")
    return (
        with_sequence_columns(
            distinct_df, keys, sequence_col, period_number(value, _SEQUENCE_BUCKET_SIZE)
        )
        .where(next_value - 1 > value)
        .select(
            *keys,
            (value + 1).alias("first_missing"),
            (next_value - 1).alias("last_missing"),
            (next_value - 1 - value).alias("n_missing"),
        )
    )
