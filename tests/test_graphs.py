"""Transfer graph jobs against brute-force versions computed in the test."""

from __future__ import annotations

import numpy as np

from kontor.operators.graph import _large_star, _small_star, connected_components, pagerank
from kontor.plans import graphs
from kontor.sources.tables import read_table


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_small_graphs(spark):
    # A path, a star, a cycle, a self loop and a lone edge.
    pairs = [(i, i + 1) for i in range(1, 30)] + [(100, j) for j in range(101, 140)] + \
            [(200, 201), (201, 202), (202, 200), (300, 300), (400, 401)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find(pairs)
    assert got == want


def test_components_match_union_find(spark, root):
    got = {r["account_id"]: (r["component_id"], r["component_size"])
           for r in graphs.transfer_graph_components(spark, root).collect()}
    t = graphs.in_bank_transfers(read_table(spark, root, "trans")).select("account_id", "partner").collect()
    want = _union_find([(r[0], r[1]) for r in t])
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}


def _power_iteration(edges, d=0.85, iters=500):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
        r = (1 - d) / n + d * (p @ r + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark, root):
    edges = [(r["src"], r["dst"], r["w"]) for r in graphs.transfer_edges(read_table(spark, root, "trans")).collect()]
    want = _power_iteration(edges)
    got = {r["account_id"]: r["rank"] for r in graphs.transfer_pagerank(spark, root).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_with_dangling_and_self_loop(spark):
    edges = [(1, 2, 1.0), (2, 3, 2.0), (2, 1, 1.0), (3, 3, 1.0), (4, 1, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = _power_iteration(edges)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_leaves_ranks_on_the_executors(spark, monkeypatch):
    frame = type(spark.range(1))
    plans, keep = [], frame.checkpoint

    def checkpoint(self, *args):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return keep(self, *args)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    pagerank(spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, w double"))
    assert len(plans) > 3 and "Broadcast" not in plans[-1]


def test_pagerank_without_transfers(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long, w double")).collect() == []


def test_a_round_of_components_reads_its_edges_four_times(spark, capsys):
    edges = spark.createDataFrame([(1, 2), (2, 1)], "a long, b long")
    _small_star(_large_star(edges)).explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") <= 4
