"""Top-N ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in the ``place`` column.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the
    limit within each task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(place, F.row_number().over(window)).where(F.col(place) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
