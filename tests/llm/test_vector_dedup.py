import numpy as np
import pyarrow as pa

from chartline.llm.vector_dedup import LINKS, SmallWorld, _search, _unit, link_vectors


def clustered(rng, groups, size, dims=16, noise=0.05):
    centres = rng.normal(size=(groups, dims))
    return np.vstack([c + noise * rng.normal(size=(size, dims)) for c in centres])


def brute_force(vectors, labels, cosine=0.93):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= cosine) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (low == root).all():
            return linked.sum(axis=1), root
        root = low


def test_graph_finds_nearest_vectors():
    rng = np.random.default_rng(1)
    vectors = _unit(np.vstack([clustered(rng, 60, 20), rng.normal(size=(800, 16))]).tolist())
    graph = SmallWorld.build(vectors)
    graph.audit(0.93)
    there = [set(np.flatnonzero(row >= 0.93)) for row in vectors @ vectors.T]
    found = [set(f.tolist()) for f in graph.within(vectors, 0.93)]
    assert all(f <= t for f, t in zip(found, there))
    assert sum(map(len, found)) >= 0.98 * sum(map(len, there))


def test_pairs_found_from_one_side_count_for_both():
    # Without links a search sees the first vector only: not itself, nor any other.
    vectors = _unit([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]])
    empty = np.full((3, LINKS), -1, np.int32).tobytes()
    shard = {"ids": [5, 6, 7], "weights": [1, 2, 1], "vectors": vectors.tobytes(), "layers": [empty], "beam": 16, "shard": 0}
    asked = {"asked": [5, 6, 7], "copies": [1, 2, 1], "queries": vectors.tobytes(), "by": 0}
    other = {"asked": [1, 2], "copies": [3, 1], "queries": vectors[1:].tobytes(), "by": 1}
    within, between = (
        {n: (k, r) for b in _search([pa.RecordBatch.from_pylist([shard | q])]) for n, k, r in zip(*b.to_pydict().values())}
        for q in (asked, other)
    )
    assert within == {5: (3, 5), 6: (3, 5), 7: (1, 7)}
    assert between == {1: (1, 1), 5: (3, 1)}


def test_audit_sees_small_groups_beside_a_large_one():
    rng = np.random.default_rng(3)
    large, small = clustered(rng, 1, 900), np.repeat(rng.normal(size=(50, 16)), 2, axis=0)
    graph = SmallWorld.build(_unit(np.vstack([large, small]).tolist()))
    for links in graph.layers:  # no way leads to the small groups
        links[links >= 900] = -1
    graph.audit(0.93)
    assert graph.beam > 16


def test_links_match_brute_force_over_shards(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack([clustered(rng, 30, 8), clustered(rng, 2, 60, noise=0.15), rng.normal(size=(150, 16))])
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 20, axis=0)])
    labels = np.arange(len(vectors)) % 2
    rows = [(int(i), v.tolist(), int(y)) for i, (v, y) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    links, root = brute_force(vectors, labels)
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(df, shard_size=100).collect()}
    assert len(out) == len(rows)
    same = sum(out[i] == (links[i], root[i], root[i] == i) for i in out)
    assert same >= 0.95 * len(out)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [
        (1, [1.0, 0.0], 1, 0), (2, [2.0, 0.1], 1, 0), (3, [1.0, 0.0], None, 0), (4, None, 1, 0), (5, [0.0, 0.0], 1, 0),
        (6, [1.0, None], 1, 0), (7, [1.0, nan], 1, 0), (None, [1.0, 0.0], 1, 0), (8, [1.0, 0.0, 0.0], 1, 0), (9, [], 1, 0),
        (10, [1.0, 0.0], 2, 0), (10, [1.0, 0.0], 2, 0), (11, [1e-200, 0.0], 1, 0),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    out = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in link_vectors(df).collect()]
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, None)]
    linked = [(1, 2, 1, True), (2, 2, 1, False), (11, 2, 1, False), (10, 1, 10, True), (10, 1, 10, True)]
    assert sorted(out, key=str) == sorted(alone + linked, key=str)
    assert link_vectors(df.limit(0)).collect() == []
