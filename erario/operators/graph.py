"""Connected components of a large graph with DataFrame joins.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest vertex in O(log^2 n) rounds. Each round is a
group-by (minimum neighbour) and an equi-join on the vertex; no round emits
all pairs of a neighbourhood, and lineage is cut with reliable checkpoints
so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.config import checkpoint_dir

MAX_ROUNDS = 200


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's neighbourhood."""
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least(F.col("m"), F.col("u")).alias("m"))
    return sym.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of those."""
    sym = _symmetric(edges)
    down = sym.where(F.col("v") <= F.col("u"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every component is already a star around its least vertex.

    Edges leave the small-star step as (larger, smaller). The graph is a set
    of such stars exactly when no vertex has two edges as the larger end and
    no centre is itself the larger end of an edge.
    """
    stats = edges.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("u").alias("leaves")).first()
    if stats["n"] != stats["leaves"]:
        return False
    centres = edges.select(F.col("v").alias("u")).distinct()
    return centres.join(edges.select("u"), "u", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Component of every vertex: (vertex, component) with component the least
    vertex id. ``edges`` has columns ``u`` and ``v`` of one orderable type;
    self-loops are allowed and give single-vertex components."""
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").checkpoint()
    vertices = edges.select(F.col("u").alias("vertex")).unionByName(edges.select(F.col("v").alias("vertex"))).distinct()
    current = edges.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
    ).distinct().checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # In the final stars every edge links a vertex (u) to its component's minimum (v).
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return (
        vertices.join(labels, vertices["vertex"] == labels["u"], "left")
        .select("vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component"))
    )
