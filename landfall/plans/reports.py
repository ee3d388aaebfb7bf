"""Plans that run reports and models on the emissions panel."""

from pyspark.sql import DataFrame, SparkSession

from landfall.emissions import models, reports, series
from landfall.operators.profiling import lookup_rows
from landfall.plans.workspace import FOCUS_ENTITY, Workspace, load
from landfall.sinks.tables import read_table

_PANEL_TABLE = "emissions_panel"


def average_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the panel as a table, then return mean emissions per entity since 2010, lowest first."""
    table_name = Workspace(spark, data_dir).store(_PANEL_TABLE)
    return reports.average_by_entity(read_table(spark, table_name))


def entity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Poland's mean emissions per year since 2010, lowest first."""
    return reports.average_by_year_for_entity(
        load(spark, data_dir, _PANEL_TABLE), FOCUS_ENTITY
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten entities with the highest emissions in any year since 2010."""
    return reports.top_entities(load(spark, data_dir, _PANEL_TABLE))


def entity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the panel as a table, then return all of Poland's rows unmodified."""
    return lookup_rows(
        spark, Workspace(spark, data_dir).store(_PANEL_TABLE), "entity", FOCUS_ENTITY
    )


def top_entities_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emitters for each year since 2010, with their prior-year rank."""
    return reports.get_top_entities_per_year(load(spark, data_dir, _PANEL_TABLE))


def emissions_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year ratio and five-year moving average for each entity and year."""
    return series.compute_yearly_change(load(spark, data_dir, _PANEL_TABLE))


def emissions_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to ten years in each entity's time series."""
    return series.interpolate_gaps(load(spark, data_dir, _PANEL_TABLE))


def emissions_trend_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's linear trend and peak year since 2010."""
    return series.compute_trends(load(spark, data_dir, _PANEL_TABLE))


def entity_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each value with the expected value for its entity and year to reveal outliers."""
    return models.compute_entity_year_effects(load(spark, data_dir, _PANEL_TABLE))


def emission_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into four clusters by their emissions trajectory from 2010 to 2024."""
    return models.cluster_entity_profiles(
        load(spark, data_dir, _PANEL_TABLE), first_year=2010, last_year=2024
    )


def emissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2020 to 2024 from earlier years only, and include the actuals for comparison."""
    return models.forecast(load(spark, data_dir, _PANEL_TABLE), last_known_year=2019)
