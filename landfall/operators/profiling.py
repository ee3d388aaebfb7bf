"""Table profiling and inspection helpers for post-load checks."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from landfall.functions.expressions import column
from landfall.schema.model import is_nested
from landfall.sinks.tables import read_table


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    """Return each column's position, type, and exact row, null and distinct counts.

    The table is scanned once, and equal values are pre-aggregated before the shuffle. Each cell is
    unpivoted into a narrow row with one column per data type, because a distinct count per column
    would replicate entire rows.
    """
    df = read_table(spark, table)
    fields = dict(enumerate(df.schema, start=1))

    def to_comparable(field: StructField) -> Column:
        return (
            F.to_json(column(field.name))
            if is_nested(field.dataType)
            else column(field.name)
        )

    values_df = df.select(
        *(to_comparable(field).alias(f"value_{i}") for i, field in fields.items())
    )
    data_types = dict.fromkeys(field.dataType for field in values_df.schema)
    slot_types = {f"slot_{i}": data_type for i, data_type in enumerate(data_types)}
    stack_args = []
    for position, field in enumerate(values_df.schema, start=1):
        value = F.col(field.name)
        stack_args.append(F.lit(position))
        stack_args += [
            value if t == field.dataType else F.lit(None).cast(t)
            for t in slot_types.values()
        ]

    is_not_null = reduce(or_, map(F.isnotnull, slot_types))
    metrics = {
        "n_rows": F.sum("count"),
        "n_null": F.sum(F.when(~is_not_null, F.col("count"))),
        "n_distinct": F.count_if(is_not_null),
    }
    column_stats_df = (
        values_df.select(
            F.stack(F.lit(len(fields)), *stack_args).alias("position", *slot_types)
        )
        .groupBy("position", *slot_types)
        .count()
        .groupBy("position")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )

    def build_column_profile(position: int, field: StructField) -> Column:
        stats = {
            name: F.max(F.when(F.col("position") == position, F.col(name)))
            for name in metrics
        }
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            *(F.coalesce(stat, F.lit(0)).alias(name) for name, stat in stats.items()),
        )

    profiles = F.array(*(build_column_profile(*item) for item in fields.items()))
    return column_stats_df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def preview_table(spark: SparkSession, table: str, n: int = 5) -> DataFrame:
    """Return up to ``n`` arbitrary rows, reading only as many files as needed."""
    return read_table(spark, table).limit(n)


def lookup_rows(spark: SparkSession, table: str, key: str, value: object) -> DataFrame:
    """Return the rows where the ``key`` column equals ``value``."""
    return read_table(spark, table).where(column(key) == value)
