"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate relational steps (join, aggregate) and cut the lineage of each
iteration with a reliable checkpoint, so a lost executor recomputes at most
one iteration and plans do not grow with the number of iterations.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which need O(log^2 n) rounds and never gather a node's neighbourhood in one
place: a hub contributes one row per edge to joins and partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.streaming.locations import ensure_checkpoint_dir


def _both_ways(pairs: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Undirected edge set from the ``ends`` of each row: both directions, no self loops, no repeats."""
    # Each row gives all its edges at once: a union would run all that is behind ``pairs`` once for each.
    edges = [F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for one, other in ends for x, y in ((one, other), (other, one))]
    return pairs.select(F.explode(F.array(*edges)).alias("edge")).select("edge.a", "edge.b").where("a != b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("mb")).select("a", F.least("a", "mb").alias("m"))
    return _both_ways(edges.where(F.col("b") > F.col("a")).join(low, "a"), ("b", "m"))


def _small_star(edges: DataFrame) -> DataFrame:
    lower = edges.where(F.col("b") < F.col("a"))
    low = lower.groupBy("a").agg(F.min("b").alias("m"))
    return _both_ways(lower.join(low, "a"), ("b", "m"), ("a", "m"))


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets; one aggregate instead of a comparison row by row."""
    return tuple(edges.agg(
        F.count(F.lit(1)), *(F.sum(F.xxhash64("a", "b", F.lit(k)).cast("decimal(38,0)")) for k in range(2))).first())


def connected_components(pairs: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``pairs`` has columns ``a`` and ``b`` (undirected edges; self loops allowed);
    ``nodes`` optionally adds isolated nodes (column ``a``). Returns
    ``node`` and ``component``.
    """
    spark = pairs.sparkSession
    ensure_checkpoint_dir(spark)
    edges = _both_ways(pairs, ("a", "b")).checkpoint()
    before = _digest(edges)
    for _ in range(max_rounds):
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("connected components did not converge")
    all_nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(F.col("a").alias("node")))
    all_nodes = all_nodes.distinct()
    star = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("mb"))
    return all_nodes.join(star, "node", "left").select(
        "node", F.least(F.col("node"), F.coalesce("mb", F.col("node"))).alias("component")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes.

    ``edges`` has ``src``, ``dst`` and ``w`` (positive weight). Iterates
    r(v) = (1-d)/N + d * (sum over u->v of r(u) * w(u,v) / W(u) + D/N), where
    D is the total rank of nodes without out-edges, until the L1 change is
    below ``tol``. Returns ``node`` and ``rank``; ranks sum to 1. Without edges
    there are no nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if not n:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy(F.col("src")).agg(F.sum("w").alias("out_weight"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
    ).checkpoint()
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        # A broadcast would bring all ranks to the driver in every iteration.
        by_source = ranks.select(F.col("node").alias("src"), "rank").hint("merge")
        contrib = norm.join(by_source, "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(contrib.hint("merge"), "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        ).checkpoint()
        delta = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = nxt.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return ranks.select("node", "rank")
