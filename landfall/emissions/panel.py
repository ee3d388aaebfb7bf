"""Emissions panel data: rows of ``entity``, ``code``, ``year`` and per-capita emissions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.values import is_finite

MEASURE_COLUMN = "emissions_total_per_capita"
PANEL_COLUMNS = ("entity", "code", "year", MEASURE_COLUMN)
PANEL_SCHEMA = f"entity string, code string, year bigint, {MEASURE_COLUMN} double"
FIRST_REPORT_YEAR = 2010


def filter_finite_measures(
    panel: DataFrame, start_year: int | None = None
) -> DataFrame:
    """Return rows with a finite measure, optionally limited to ``start_year`` and later."""
    finite_df = panel.where(is_finite(F.col(MEASURE_COLUMN)))
    return (
        finite_df
        if start_year is None
        else finite_df.where(F.col("year") >= start_year)
    )


def yearly(
    panel: DataFrame, agg_func: Callable[[str], Column], start_year: int | None = None
) -> DataFrame:
    """Aggregate the panel to one ``emissions`` value per entity and year.

    Window partitions by entity are small after this step, even if the input is skewed.
    """
    return (
        filter_finite_measures(panel, start_year)
        .where(F.isnotnull("entity") & F.isnotnull("year"))
        .groupBy("entity", "year")
        .agg(agg_func(MEASURE_COLUMN).alias("emissions"))
    )
