"""Time series analysis of yearly emissions per entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.emissions.panel import FIRST_REPORT_YEAR, yearly


def compute_yearly_change(panel: DataFrame) -> DataFrame:
    """Return yearly means with the prior year's value, year-over-year ratio and 5-year rolling mean."""
    entity_window = Window.partitionBy("entity").orderBy("year")
    is_consecutive = F.lag("year").over(entity_window) + 1 == F.col("year")
    return (
        yearly(panel, F.avg)
        .withColumn(
            "previous", F.when(is_consecutive, F.lag("emissions").over(entity_window))
        )
        .withColumn("ratio", F.try_divide("emissions", "previous"))
        .withColumn(
            "mean_5y", F.avg("emissions").over(entity_window.rangeBetween(-4, 0))
        )
    )


def interpolate_gaps(panel: DataFrame, max_gap_years: int = 10) -> DataFrame:
    """Linearly interpolate short gaps in the yearly means, flagging added rows as ``filled``."""
    entity_window = Window.partitionBy("entity").orderBy("year")
    years_to_next = F.try_subtract(F.lead("year").over(entity_window), "year")
    span = F.col("span")
    step = F.col("step")
    value = F.col("emissions")
    interpolated = value + (F.col("next_emissions") - value) * step / span
    return (
        yearly(panel, F.avg)
        .withColumn("next_emissions", F.lead("emissions").over(entity_window))
        .withColumn(
            "span",
            F.when(years_to_next <= max_gap_years + 1, years_to_next).otherwise(1),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "entity",
            (F.col("year") + step).alias("year"),
            F.when(step == 0, value).otherwise(interpolated).alias("emissions"),
            (step > 0).alias("filled"),
        )
    )


def compute_trends(
    panel: DataFrame, start_year: int = FIRST_REPORT_YEAR, min_years: int = 3
) -> DataFrame:
    """Return the least-squares slope and earliest peak of each entity's yearly maxima."""
    peak = F.max(F.struct("emissions", (-F.col("year")).alias("negated_year")))
    return (
        yearly(panel, F.max, start_year)
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_years"),
            F.regr_slope("emissions", F.col("year") - start_year).alias("slope"),
            (-peak["negated_year"]).alias("peak_year"),
            peak["emissions"].alias("peak_emissions"),
        )
        .where(F.col("n_years") >= min_years)
    )
