"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import skew_join
from landfall.session import materialize


def connected_components(
    input_edges: DataFrame, n_edges: int | None = None
) -> DataFrame:
    """Return each ``node``'s ``component`` in the undirected graph with edges (``a``, ``b``).

    A component is identified by its smallest node, which has no output row. The number of
    iterations is logarithmic in the longest path, and the edge count never increases. If known,
    pass it as ``n_edges`` to size the tables written in each iteration.
    """
    edges = materialize(_to_canonical_edges(input_edges, "a", "b").distinct(), n_edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), n_edges)), n_edges
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _to_canonical_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest, replacing the old edges."""
    joined = skew_join(edges, _get_min_neighbours(edges), ["high"])
    is_lowest = F.col("low") == F.col("lowest")
    high = F.when(is_lowest, F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("has_lower").alias("has_lower"), F.count("*").alias("n")
    )
    return nodes.where(F.col("has_lower") & (F.col("n") > 1)).isEmpty()
