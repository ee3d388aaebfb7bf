"""Rankings and averages of per-capita emissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.emissions.panel import (
    FIRST_REPORT_YEAR,
    MEASURE_COLUMN,
    filter_finite_measures,
    yearly,
)
from landfall.operators.joins import skew_join
from landfall.operators.ranking import top_n_per_group
from landfall.session import checkpointed

AVG_COLUMN = f"avg_{MEASURE_COLUMN}"
MAX_COLUMN = f"max_{MEASURE_COLUMN}"


def average_by_entity(
    panel: DataFrame, start_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Return mean emissions per entity, lowest first. Null entities form their own group."""
    means = (
        filter_finite_measures(panel, start_year)
        .groupBy("entity")
        .agg(F.avg(MEASURE_COLUMN).alias(AVG_COLUMN))
    )
    return means.orderBy(AVG_COLUMN, "entity")


def average_by_year_for_entity(
    panel: DataFrame, entity: str, start_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Return one entity's mean emissions per year, lowest first."""
    entity_df = filter_finite_measures(panel, start_year).where(
        F.col("entity") == entity
    )
    return (
        entity_df.groupBy("entity", "year")
        .agg(F.avg(MEASURE_COLUMN).alias(AVG_COLUMN))
        .orderBy(AVG_COLUMN, "year")
    )


def top_entities(
    panel: DataFrame, start_year: int = FIRST_REPORT_YEAR, n: int = 10
) -> DataFrame:
    """Return the top ``n`` entities by maximum emissions in any year, highest first."""
    valid_df = filter_finite_measures(panel, start_year).where(F.isnotnull("entity"))
    maxima = valid_df.groupBy("entity").agg(F.max(MEASURE_COLUMN).alias(MAX_COLUMN))
    return maxima.orderBy(F.desc(MAX_COLUMN), "entity").limit(n)


def build_combined_report(
    panel: DataFrame, entity: str, start_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Union the three reports above into rows of ``report, entity, year, value``."""

    def label_report(report: DataFrame, label: str, value_column: str) -> DataFrame:
        year = F.col("year") if "year" in report.columns else F.lit(None).cast("bigint")
        return report.select(F.lit(label), "entity", year, value_column)

    return (
        label_report(average_by_entity(panel, start_year), "average", AVG_COLUMN)
        .union(
            label_report(
                average_by_year_for_entity(panel, entity, start_year),
                entity.lower(),
                AVG_COLUMN,
            )
        )
        .union(label_report(top_entities(panel, start_year), "top", MAX_COLUMN))
        .toDF("report", "entity", "year", "value")
    )


def get_top_entities_per_year(
    panel: DataFrame, start_year: int = FIRST_REPORT_YEAR, n: int = 10
) -> DataFrame:
    """Return the top ``n`` emitters per year, with their overall rank in the previous year.

    To avoid sorting a full year, the previous rank is the count of higher-ranked entities plus one.
    """
    yearly_maxima = checkpointed(yearly(panel, F.max, start_year - 1))
    top_emitters = top_n_per_group(
        yearly_maxima.where(F.col("year") >= start_year),
        ["year"],
        [F.desc("emissions"), "entity"],
        n,
    ).withColumn("year_before", F.col("year") - 1)

    peers = yearly_maxima.toDF("rival", "year_before", "rival_emissions")
    previous_emissions = top_emitters.select("entity", "year_before").join(
        yearly_maxima.withColumnRenamed("year", "year_before"),
        ["entity", "year_before"],
    )
    peer_ranks_higher = (F.col("rival_emissions") > F.col("emissions")) | (
        (F.col("rival_emissions") == F.col("emissions"))
        & (F.col("rival") < F.col("entity"))
    )
    previous_ranks = (
        skew_join(peers, previous_emissions, ["year_before"])
        .groupBy("entity", "year_before")
        .agg((F.count_if(peer_ranks_higher) + 1).alias("previous_place"))
    )
    return top_emitters.join(previous_ranks, ["entity", "year_before"], "left").select(
        "year", "place", "entity", "emissions", "previous_place"
    )
