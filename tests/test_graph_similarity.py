"""Graph and set-similarity operators against brute-force answers on made-up data."""

import itertools
import random

import numpy as np

from chartline.operators.graph import connected_components, pagerank
from chartline.operators.similarity import near_duplicate_sets


def _graph(seed=7, n=40, m=45):
    rnd = random.Random(seed)
    ids = [f"v{i:03d}" for i in range(n)]
    edges = set()
    while len(edges) < m:
        a, b = rnd.sample(ids[:32], 2)
        edges.add((min(a, b), max(a, b)))
    return ids, sorted(edges)


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_connected_components_match_union_find(spark):
    ids, edges = _graph()
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges + [(b, a) for a, b in edges[:5]] + [("v001", "v001")], "a string, b string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, edges)


def _pagerank_dense(ids, edges, d=0.85):
    n = len(ids)
    idx = {k: i for i, k in enumerate(ids)}
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[b], idx[a]] = adj[idx[a], idx[b]] = 1.0
    deg = adj.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[deg == 0].sum()
        share = np.divide(r, deg, out=np.zeros(n), where=deg > 0)
        r = (1 - d) / n + d * (adj @ share + dangling / n)
    return {k: r[idx[k]] for k in ids}, {k: int(deg[idx[k]]) for k in ids}


def test_pagerank_matches_dense_power_iteration(spark):
    ids, edges = _graph(seed=3)
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "a string, b string")
    for damping, tol, err in ((0.85, 1e-12, 1e-12), (0.5, 1e-9, 1e-8)):
        expected, degrees = _pagerank_dense(ids, edges, damping)
        got = pagerank(v, e, damping=damping, tol=tol).collect()
        assert abs(sum(r["rank"] for r in got) - 1.0) < err * len(ids)
        for r in got:
            assert abs(r["rank"] - expected[r["id"]]) < err
            assert r["degree"] == degrees[r["id"]]


def test_near_duplicate_sets_match_exact_jaccard(spark):
    rnd = random.Random(11)
    universe = [f"t{i}" for i in range(60)]
    base = rnd.sample(universe, 30)
    sets = {}
    for k in range(12):
        s = set(base)
        for _ in range(k):
            s.discard(rnd.choice(sorted(s)))
            s.add(rnd.choice(universe))
        sets[(f"p{k % 3}", k)] = sorted(s)
    sets[("p9", 99)] = sorted(base)
    sets[("p8", 98)] = sorted(base)
    rows = [(p, k, m) for (p, k), m in sets.items()]
    df = spark.createDataFrame(rows, "pl string, k int, members array<string>")
    got = {
        ((r["a_pl"], r["a_k"]), (r["b_pl"], r["b_k"])): r["similarity"]
        for r in near_duplicate_sets(df, ["pl", "k"], "members", min_similarity=0.7).collect()
    }
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        exact[(a, b)] = len(sa & sb) / len(sa | sb)
    for pair, j in exact.items():
        if j >= 0.85:
            assert pair in got
    for pair, sim in got.items():
        assert abs(sim - exact[pair]) < 1e-12
        assert exact[pair] >= 0.7
