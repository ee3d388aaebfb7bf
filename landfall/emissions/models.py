"""Statistical models for the emissions time series."""

from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.emissions.panel import FIRST_REPORT_YEAR, MEASURE_COLUMN, yearly
from landfall.functions.expressions import let
from landfall.functions.values import is_finite
from landfall.operators.fixed_effects import fit_two_way_fixed_effects
from landfall.session import checkpointed

_TREND_POINTS = 5
_TRAINING_YEARS = 10


def compute_entity_year_effects(
    panel: DataFrame, start_year: int = FIRST_REPORT_YEAR
) -> DataFrame:
    """Compare each yearly mean with the value predicted by entity and year fixed effects."""
    yearly_means = _compute_positive_yearly_means(panel, start_year).withColumn(
        "logarithm", F.ln("emissions")
    )
    expected = F.exp("fitted")
    return fit_two_way_fixed_effects(
        yearly_means, "entity", "year", "logarithm"
    ).select(
        "entity",
        "year",
        F.col("emissions").alias("observed"),
        expected.alias("expected"),
        F.try_divide("emissions", expected).alias("ratio"),
    )


def cluster_entity_profiles(
    panel: DataFrame, first_year: int, last_year: int, k: int = 4, n_restarts: int = 3
) -> DataFrame:
    """Cluster entities with a positive value in every year by the shape of their time series.

    A profile is the mean-centered log series, so clustering is independent of scale. The k-means
    run with the lowest cost is kept. ``distance`` is the squared distance to the cluster centroid.
    """
    years = range(first_year, last_year + 1)
    log_emissions = F.ln("emissions")
    yearly_logs = (
        F.max(F.when(F.col("year") == year, log_emissions)) for year in years
    )
    profiles = checkpointed(
        _compute_positive_yearly_means(
            panel.where(F.col("year") <= last_year), first_year
        )
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_years"),
            F.array(*(value - F.avg(log_emissions) for value in yearly_logs)).alias(
                "profile"
            ),
        )
        .where(F.col("n_years") == len(years))
    ).withColumn("features", array_to_vector(F.col("profile")))

    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        k_means = KMeans(k=k, predictionCol="cluster", maxIter=100, tol=1e-4)
        models = (k_means.setSeed(seed).fit(profiles) for seed in range(n_restarts))
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )

    indices = range(len(years))
    centroids = clustered.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[i]) for i in indices)).alias("centre")
    )
    distance = sum((F.col("profile")[i] - F.col("centre")[i]) ** 2 for i in indices)
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        "entity", "cluster", distance.alias("distance")
    )


def forecast(panel: DataFrame, last_known_year: int, horizon: int = 5) -> DataFrame:
    """Forecast each entity beyond ``last_known_year``, with a last-value baseline and actuals.

    Extrapolates a Theil-Sen fit of the last five values, which is robust to a single outlier.
    Entities with fewer than five values in the ten years up to ``last_known_year`` are excluded.
    """
    yearly_means = yearly(panel, F.avg, last_known_year - _TRAINING_YEARS + 1)
    point = F.struct(
        (F.col("year") - last_known_year).alias("x"), F.col("emissions").alias("y")
    )
    histories = (
        yearly_means.where(F.col("year") <= last_known_year)
        .groupBy("entity")
        .agg(F.sort_array(F.collect_list(point), asc=False).alias("points"))
        .where(F.size("points") >= _TREND_POINTS)
    )

    points = [F.col("points")[i] for i in range(_TREND_POINTS)]
    slope = _median(
        [(a["y"] - b["y"]) / (a["x"] - b["x"]) for a, b in combinations(points, 2)]
    )
    intercept = _median([p["y"] - F.col("slope") * p["x"] for p in points])
    prediction = F.col("level") + F.col("slope") * F.col("ahead")
    forecasts = (
        histories.withColumn("slope", slope)
        .withColumns({"level": intercept, "baseline": points[0]["y"]})
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "entity",
            (F.col("ahead") + last_known_year).cast("bigint").alias("year"),
            F.when(is_finite(prediction), prediction)
            .otherwise(F.col("baseline"))
            .alias("forecast"),
            "baseline",
        )
    )
    actuals = yearly_means.where(F.col("year") > last_known_year).withColumnRenamed(
        "emissions", "actual"
    )
    return forecasts.join(actuals, ["entity", "year"], "left")


def _compute_positive_yearly_means(panel: DataFrame, start_year: int) -> DataFrame:
    return yearly(panel.where(F.col(MEASURE_COLUMN) > 0), F.avg, start_year)


def _median(values: list[Column]) -> Column:
    lower = (len(values) - 1) // 2
    upper = len(values) // 2
    return let(
        F.sort_array(F.array(*values)),
        lambda ordered: (ordered[lower] + ordered[upper]) / 2,
    )
