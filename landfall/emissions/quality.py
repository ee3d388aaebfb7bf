"""Data quality checks applied to snapshot rows before they are written to silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.emissions.panel import MEASURE_COLUMN
from landfall.functions.values import is_finite
from landfall.operators.joins import skew_join
from landfall.session import checkpointed, materialize
from landfall.sinks.tables import overwrite_table

VALID = "valid"


def with_quality_verdict(panel: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's validation result.

    Row-level failures are ``no_entity``, ``no_year``, ``no_measure`` and ``negative``. The
    remaining rows are grouped by entity and year. If their values differ, all are marked
    ``conflict``; otherwise one is ``valid`` and its duplicates are marked ``repeat``.
    """
    measure = F.col(MEASURE_COLUMN)
    row_error = (
        F.when(F.isnull("entity") | (F.trim("entity") == ""), "no_entity")
        .when(F.isnull("year"), "no_year")
        .when(measure.isNull() | ~is_finite(measure), "no_measure")
        .when(measure < 0, "negative")
    )
    # Row IDs distinguish exact duplicates. Materialize them so recomputation cannot change them.
    checked_df = materialize(
        panel.withColumns(
            {"verdict": row_error, "row_id": F.monotonically_increasing_id()}
        )
    )
    passed_df = checked_df.where(F.isnull("verdict"))
    group_stats = passed_df.groupBy("entity", "year").agg(
        (F.min(measure) != F.max(measure)).alias("disagrees"),
        F.min("row_id").alias("kept_id"),
    )
    group_verdict = (
        F.when(F.col("disagrees"), "conflict")
        .when(F.col("row_id") == F.col("kept_id"), VALID)
        .otherwise("repeat")
    )
    classified_df = skew_join(passed_df, group_stats, ["entity", "year"]).withColumn(
        "verdict", group_verdict
    )
    columns = [*panel.columns, "verdict"]
    return classified_df.select(*columns).union(
        checked_df.where(F.isnotnull("verdict")).select(*columns)
    )


def apply_quality_gate(
    panel: DataFrame, silver_table: str, quarantine_table: str
) -> DataFrame:
    """Write valid rows to silver, quarantine the rest, and return counts by entity and verdict."""
    checked_df = checkpointed(with_quality_verdict(panel))
    is_valid = F.col("verdict") == VALID
    silver = overwrite_table(checked_df.where(is_valid).drop("verdict"), silver_table)
    quarantine = overwrite_table(checked_df.where(~is_valid), quarantine_table)
    return (
        quarantine.unionByName(silver.withColumn("verdict", F.lit(VALID)))
        .groupBy("entity", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )
