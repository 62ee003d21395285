import random

import numpy as np

from chartline.llm.ngram_join import join_documents, one_of_each_group
from chartline.llm.similar_sets import _remaining_pairs
from tests.conftest import data_dir


def shingle_set(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """Component per document from comparing all pairs; texts use plain spaces only."""
    sets = {i: shingle_set(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words]


def test_matches_brute_force(spark):
    rng = random.Random(3)
    docs = []
    notice = [f"n{i}" for i in range(12)]
    for size in (1, 3, 5, 7, 9, 12, 20, 40, 70, 130, 300, 700):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for share in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.1):
                docs.append(edited(rng, base, share))
            docs.append(base[: max(1, size * 4 // 5)])
            docs.append(notice + base[: size // 2])
    rows = [(i, " ".join(w)) for i, w in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in join_documents(df).collect()}
    assert out == brute_force(rows)


def test_given_documents_keep_one_of_each_group(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    out = join_documents(docs).collect()
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in out}


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "One two", 0), (5, "one  TWO", 0), (None, text, 0),
        (7, text, 0), (7, text, 0), (8, text.upper(), 0), (9, "long " * 100000, 0), (10, "é 😀 x", 0),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, node long")
    out = [(r.doc_id, r.n_shingles, r.component_id) for r in join_documents(df).collect()]
    assert sorted(out, key=str) == sorted(
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (None, 56, 7), (7, 56, 7), (7, 56, 7), (8, 56, 7), (9, 1, 9), (10, 1, 10)],
        key=str,
    )
    assert join_documents(df.limit(0)).collect() == []
    assert one_of_each_group(df.limit(0)).collect() == []


def test_loose_copies_are_ruled_out_before_sets_are_compared(spark):
    """Variants of one set that all differ a little too much leave few pairs to verify."""
    rng = np.random.default_rng(4)
    base, rows = rng.integers(1, 2**63, 146), []
    for node in range(60):
        own = np.sort(np.append(rng.permutation(base)[:132], rng.integers(1, 2**63, 14)))
        rows.append((node, bytearray(own.tobytes())))
    sets = spark.createDataFrame(rows, "node long, elements binary")
    nodes = sets.selectExpr("node", "node AS component")
    assert _remaining_pairs(nodes, sets, 75).count() < 60  # of 1,770
