"""PageRank over multiple independent graphs in a single DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import HotKeys, skew_join
from landfall.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``n_inbound`` and ``score`` per ``node`` from distinct ``graph, source, target`` edges.

    Scores start uniform and sum to 1 within each graph. Teleport mass and the entire mass of
    dangling nodes go to a per-graph virtual vertex, the *pool*, whose mass is shared equally by all
    nodes. Treating the pool as a vertex makes each iteration a single join and aggregation, with no
    separate pass for dangling nodes.
    """
    edges = materialize(edges)
    vertices = materialize(_build_vertices(edges))
    nodes = vertices.where(F.isnotnull("node")).drop("n_nodes")
    pools = vertices.where(F.isnull("node")).select(
        "graph", F.col("id").alias("pool"), "n_nodes"
    )
    nodes = materialize(skew_join(nodes, pools, ["graph"]))
    transitions = materialize(_build_transition_weights(edges, nodes, damping))

    hot_sources = HotKeys.measure(transitions, ["id"])
    mass = pools.select(F.col("pool").alias("id"), F.lit(1.0).alias("mass"))
    for iteration in range(1, iterations + 1):
        mass = (
            hot_sources.join(transitions, mass)
            .groupBy(F.col("to").alias("id"))
            .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            mass = materialize(mass)

    pool_mass = mass.select(F.col("id").alias("pool"), F.col("mass").alias("pooled"))
    score = F.coalesce("mass", F.lit(0.0)) + F.col("pooled") / F.col("n_nodes")
    return (
        skew_join(nodes, pool_mass, ["pool"])
        .join(mass, "id", "left")
        .select("graph", "node", "n_inbound", score.alias("score"))
    )


def _build_vertices(edges: DataFrame) -> DataFrame:
    """Return nodes with their degrees, plus one pool per graph (null ``node``), each with an ``id``."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, source, 0, target, 1) AS (node, inbound)"
    )
    nodes = endpoints.groupBy("graph", "node").agg(
        F.sum("inbound").alias("n_inbound"),
        F.sum(1 - F.col("inbound")).alias("n_outbound"),
    )
    pools = nodes.groupBy("graph").agg(F.count("*").alias("n_nodes"))
    vertices = nodes.unionByName(pools, allowMissingColumns=True)
    return vertices.withColumn("id", F.monotonically_increasing_id())


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from vertex ``id`` to vertex ``to``."""
    targets = nodes.select(
        "graph", F.col("node").alias("target"), F.col("id").alias("to")
    )
    hot_targets = HotKeys.measure(edges, ["graph", "target"])
    source_edges = skew_join(
        edges, nodes.withColumnRenamed("node", "source"), ["graph", "source"]
    )
    edge_transitions = hot_targets.join(source_edges, targets).select(
        "id", "to", "pool", "n_nodes", (damping / F.col("n_outbound")).alias("share")
    )
    teleport_prob = F.when(F.col("n_outbound") > 0, 1 - damping).otherwise(1.0)
    teleport_transitions = nodes.select(
        "id", F.col("pool").alias("to"), "pool", "n_nodes", teleport_prob.alias("share")
    )
    node_transitions = edge_transitions.unionByName(teleport_transitions)
    # Pool mass is spread uniformly over all nodes, so its transition weights are the mean of theirs.
    pool_transitions = node_transitions.groupBy(F.col("pool").alias("id"), "to").agg(
        F.sum(F.col("share") / F.col("n_nodes")).alias("share")
    )
    return node_transitions.select("id", "to", "share").unionByName(pool_transitions)
