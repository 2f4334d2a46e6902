"""Graph algorithms against brute-force answers on made-up graphs."""

from __future__ import annotations

import numpy as np

from filingscope.operators.graphs import connected_components, pagerank


def _brute_pagerank(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.full(n, 1 / n)
    for _ in range(5000):
        s = (1 - d) / n + d * (p.T @ s + s[out == 0].sum() / n)
    return {node: s[idx[node]] for node in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes = [1, 2, 3, 4, 5, 6]
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 2), (4, 5, 1)]  # node 6 has no edges
    got = {r["node"]: r["score"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long, w long")).collect()}
    want = _brute_pagerank(nodes, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(got[node] - want[node]) < 1e-9


def test_pagerank_needs_few_rounds(spark):
    # In a path, plain rounds only shrink the error by the damping factor each.
    nodes = list(range(30))
    edges = [(n, n + 1, 1 + n % 3) for n in nodes[:-2]]  # the last node has no edges
    got = {r["node"]: r["score"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long, w long"), max_rounds=50).collect()}
    want = _brute_pagerank(nodes, edges)
    assert got.keys() == want.keys()
    for node in nodes:
        assert abs(got[node] - want[node]) < 1e-12


def test_connected_components_match_union_find(spark):
    nodes = list(range(1, 13))
    edges = [(5, 3), (3, 9), (9, 12), (2, 2), (7, 8), (8, 11), (11, 1)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = {r["node"]: r["label"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == want
