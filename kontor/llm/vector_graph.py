"""Nearest neighbours by inner product, through pruned proximity graphs.

The vectors are dealt into shards of bounded size, and each shard gets a directed
graph. A node's edges come from a greedy search for it: of the nodes met, the
nearest is kept and everything much nearer to it than to the node is pruned,
until enough diverse edges remain. A query walks every shard's graph with a beam
of its best nodes so far, and its results are the best of all shards.

Lengths of vectors differ in general, so inside a graph each vector gets one more
component which makes all equally long; the largest inner product is then the
smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.storage import stored
from kontor.sources.tables import read_table

NEIGHBOURS = 20
SHARD = 5_000  # vectors of a graph
EDGES = 32
BEAM = 96
RELAXED = 1.2  # how much nearer to a kept edge a node must be to lose its own
QUERY_BLOCK = 2_000
TOGETHER = 250  # searches that step through the graph side by side
EXPAND = 4  # nodes of a beam whose edges a step follows


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best nodes found for each query, best first, -1 where there are fewer."""
    count = len(queries)
    rows = np.arange(count)[:, None]
    best = np.full((count, beam), -1)
    score = np.full((count, beam), -np.inf, np.float32)
    best[:, 0], score[:, 0] = start, queries @ points[start]
    waits = np.zeros((count, beam), bool)
    waits[:, 0] = True
    seen = np.zeros((count, len(points) + 1), bool)  # the last place stands for no node
    seen[:, start] = seen[:, -1] = True
    while waits.any():
        chosen = np.argsort(~waits, axis=1, kind="stable")[:, :EXPAND]
        nodes = np.where(waits[rows, chosen], best[rows, chosen], -1)
        waits[rows, chosen] = False
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(count, -1)
        near.sort(axis=1)
        new = ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        near = np.where(new, near, -1)
        found = np.where(new, np.einsum("qkd,qd->qk", points[near], queries), -np.inf)
        score = np.concatenate([score, found], axis=1)
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        score = score[rows, order]
        best = np.concatenate([best, near], axis=1)[rows, order]
        waits = np.concatenate([waits, new], axis=1)[rows, order]
    return best


def pruned(points: np.ndarray, node: int, near: np.ndarray) -> np.ndarray:
    """At most ``EDGES`` of the nodes ``near``: the nearest, and others in other directions."""
    near = np.unique(near[(near >= 0) & (near != node)])
    length = float(points[node] @ points[node])
    apart = length - points[near] @ points[node]
    order = np.argsort(apart, kind="stable")
    near, apart = near[order], apart[order]
    between = length - points[near] @ points[near].T
    left, kept = np.ones(len(near), bool), []
    for k in range(len(near)):
        if left[k]:
            kept.append(k)
            if len(kept) == EDGES:
                break
            left &= RELAXED**2 * between[k] > apart
    return near[kept]


def build_graph(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each node (-1 where it has fewer) and the node where searches start."""
    random, count = np.random.default_rng(seed), len(points)
    start = int(np.argmax(points @ points.mean(axis=0)))
    graph = np.full((count, 2 * EDGES), -1)
    graph[:, :EDGES // 2] = random.integers(0, count, (count, EDGES // 2))
    for batch in np.array_split(random.permutation(count), -(-count // TOGETHER)):
        found = beam_search(points, graph, start, points[batch], BEAM)
        for node, near in zip(batch.tolist(), found, strict=True):
            kept = pruned(points, node, np.concatenate([near, graph[node]]))
            graph[node] = -1
            graph[node, :len(kept)] = kept
            for other in kept.tolist():
                if node in graph[other]:
                    continue
                free = np.flatnonzero(graph[other] < 0)
                if len(free):
                    graph[other, free[0]] = node
                else:
                    edges = pruned(points, other, np.append(graph[other], node))
                    graph[other] = -1
                    graph[other, :len(edges)] = edges
    return graph, start


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and its ``size``, without vectors that have no direction."""
    vector = F.col("embedding").cast("array<double>")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd & (length > 0)).withColumn(
        "size", F.size("vector")).dropDuplicates(["vec_id"])


def build_shards(vectors: DataFrame, neighbours: int) -> DataFrame:
    """One graph per shard: its distinct vectors, their edges, and the ids that have each vector."""
    # Of equal vectors only the smallest ids can be among the nearest; one more for a query's own.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = vectors.withColumn("place", place).where(F.col("place") <= neighbours + 1)
    shards = vectors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    dealt = rows.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, of = np.unique(np.stack(rows["vector"]), axis=0, return_inverse=True)
        length = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(length.max() - length)]).astype(np.float32)
        graph, start = build_graph(points)
        return pd.DataFrame([{
            "size": rows["size"].iloc[0], "shard": rows["shard"].iloc[0], "start": start,
            "ids": rows["vec_id"].to_numpy(np.int64), "of": of.reshape(-1).astype(np.int32),
            "vectors": vectors.tobytes(), "points": points.tobytes(), "graph": graph.astype(np.int32).tobytes()}])

    return dealt.select("size", "shard", "vec_id", "vector").groupBy("size", "shard").applyInPandas(
        build, "size int, shard long, start int, ids array<long>, of array<int>, vectors binary, points binary, graph binary")


def search_shards(shards: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """Each query's best candidates of each shard: ``query_id``, ``vec_id`` and ``score``."""
    def search(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for row in table.itertuples(index=False):
                vectors = np.frombuffer(row.vectors).reshape(-1, row.size)
                points = np.frombuffer(row.points, np.float32).reshape(len(vectors), -1)
                graph = np.frombuffer(row.graph, np.int32).reshape(len(vectors), -1)
                ids, of = np.asarray(row.ids), np.asarray(row.of)
                by_vector = np.lexsort([ids, of])
                first = np.searchsorted(of[by_vector], np.arange(len(vectors) + 1))
                queries = np.stack([np.asarray(q["vector"]) for q in row.queries])
                targets = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
                found = []
                for at in range(0, len(queries), TOGETHER):
                    best = beam_search(points, graph, row.start, targets[at:at + TOGETHER], BEAM)
                    for k, nodes in enumerate(best, at):
                        nodes = nodes[nodes >= 0]
                        members = np.concatenate([by_vector[first[n]:first[n + 1]] for n in nodes])
                        members = members[ids[members] != row.queries[k]["vec_id"]]
                        score = vectors[of[members]] @ queries[k]
                        top = np.lexsort([ids[members], -score])[:neighbours]
                        found.append(pd.DataFrame({
                            "query_id": row.queries[k]["vec_id"], "vec_id": ids[members][top], "score": score[top]}))
                yield pd.concat(found)

    blocks = F.ceil(F.count(F.lit(1)) / QUERY_BLOCK)
    counts = queries.groupBy("size").agg(blocks.alias("blocks"))
    blocks = queries.join(counts, "size").groupBy("size", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    targets = blocks.join(shards.select("size", "shard"), "size")
    return targets.join(shards, ["size", "shard"]).drop("block", "shard").mapInPandas(
        search, "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product, for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, nearest first and ties by the smaller id; a
    query never finds its own id. Scores are exact; which vectors are found is
    approximate.

    Vectors that are null, zero or have null or infinite components take no part,
    neither do null ids. Equal vectors are all found. Rows that repeat an id count
    once. Vectors of different sizes are never compared. Fewer candidates than
    ``neighbours`` give fewer rows, an empty table none.
    """
    shards = stored(build_shards(stored(valid_vectors(vectors), "vectors"), neighbours), "vector_graphs")
    found = search_shards(shards, valid_vectors(queries), neighbours)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
