"""Two-way (unit and period) fixed effects regression for unbalanced panels."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import checkpointed


def fit_two_way_fixed_effects(
    panel: DataFrame,
    unit_col: str,
    period_col: str,
    value_col: str,
    max_periods: int = 2_000,
) -> DataFrame:
    """Add a ``fitted`` column with the sum of the least-squares unit and period effects.

    ``panel`` has one row per unit and period. Any number of unit effects are partialled out exactly
    (Frisch-Waugh-Lovell), leaving one normal equation per period. These are aggregated in one pass
    and solved directly, so the fit does not depend on a convergence threshold. Memory use is
    quadratic in the number of periods, so exceeding ``max_periods`` raises a ``ValueError``.
    """
    # A unit has at most one row per period, so each window partition is small.
    unit_window = Window.partitionBy(unit_col)
    with_means = checkpointed(
        panel.withColumn("_unit_mean", F.avg(value_col).over(unit_window))
    )
    period_totals = (
        with_means.groupBy(period_col)
        .agg(F.sum(F.col(value_col) - F.col("_unit_mean")))
        .limit(max_periods + 1)
        .collect()
    )
    if len(period_totals) > max_periods:
        raise ValueError(
            f"Expected at most {max_periods} different values of {period_col}."
        )
    if not period_totals:
        return panel.withColumn("fitted", F.col(value_col))

    periods, rhs = zip(*period_totals)
    period_idx = (F.array_position(F.lit(list(periods)), F.col(period_col)) - 1).cast(
        "int"
    )
    indexed = with_means.withColumn("_index", period_idx)
    # The system is rank-deficient by one per connected group of units, but all solutions give the
    # same fitted values.
    effects = np.linalg.lstsq(
        _build_normal_matrix(indexed, unit_col, len(periods)), rhs, 1e-12
    )[0]

    period_effect = F.lit(effects.tolist())[F.col("_index")]
    fitted = (
        F.col("_unit_mean") + period_effect - F.avg(period_effect).over(unit_window)
    )
    return indexed.select(*panel.columns, fitted.alias("fitted"))


def _build_normal_matrix(panel: DataFrame, unit_col: str, n_periods: int) -> np.ndarray:
    """Build the period graph Laplacian; each unit connects its ``n`` periods with weight ``1/n``."""

    def sum_edge_weights(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        adjacency = np.zeros((n_periods, n_periods))
        for batch in batches:
            incidence = np.zeros((len(batch), n_periods))
            for row, periods in enumerate(batch["periods"]):
                incidence[row, periods] = 1.0
            weights = batch["count"].to_numpy() / incidence.sum(axis=1)
            adjacency += incidence.T @ (incidence * weights[:, None])
        (flat_idx,) = np.nonzero(adjacency.ravel())
        yield pd.DataFrame({"cell": flat_idx, "weight": adjacency.ravel()[flat_idx]})

    period_patterns = (
        panel.groupBy(unit_col)
        .agg(F.sort_array(F.collect_list("_index")).alias("periods"))
        .groupBy("periods")
        .count()
    )
    partial_sums = period_patterns.mapInPandas(
        sum_edge_weights, "cell bigint, weight double"
    )
    totals = partial_sums.groupBy("cell").sum("weight")
    flat_idx, weight = (values.to_numpy() for values in totals.toArrow().columns)
    adjacency = np.zeros((n_periods, n_periods))
    adjacency.flat[flat_idx] = weight
    np.fill_diagonal(adjacency, 0.0)
    return np.diag(adjacency.sum(axis=1)) - adjacency
