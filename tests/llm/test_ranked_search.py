import math
import random
import re
from collections import Counter

import pytest

from chartline.llm import ranked_search
from chartline.llm.ranked_search import benchmark_matches, search
from tests.conftest import data_dir


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def brute_force(docs, items, most=50):
    """Scores of all documents for every item, one by one."""
    counts = [(i, Counter(split(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 100 - 50 + (50 * size * n) // max(1, total)
            score = 0
            for t in set(split(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:most], 1)}
    return out


def rows(df):
    found = [tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("tree_terms", [300, 2_000_000])
def test_matches_brute_force(spark, tree_terms):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "the", "THE"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 80), weights=[1 / (j + 1) for j in range(63)]))) for i in range(700)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(200)]
    items = [(i, "-".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(12)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert rows(search(df, spark.createDataFrame(items, "item_id int, text string"), tree_terms=tree_terms)) == brute_force(docs, items)


def test_given_tables(spark):
    read = spark.read.parquet
    docs = [tuple(r) for r in read(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read(data_dir("sf0.001") + "/benchmark.parquet").select("item_id", "text").collect()]
    assert rows(benchmark_matches(spark, data_dir("sf0.001"))) == brute_force(docs, items)


def test_many_query_terms_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 3)
    docs = [(i, f"a{i} b{i % 3} c") for i in range(9)]
    items = [(i, f"a{i} b{i % 2}") for i in range(6)]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert rows(found) == brute_force(docs, items)


def test_odd_rows(spark):
    docs = [(1, None, 0), (2, "", 0), (3, "!? \n", 0), (4, "Zig zag", 0), (4, "Zig zag", 0), (None, "zig", 0), (5, "no " * 200000 + "zag", 0), (6, "ähm", 0), (7, "x", 0), (8, "y", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, size int")
    items = spark.createDataFrame([("a", None, 1), ("b", "", 1), ("c", "zig", 1), ("c", "ZAG zag", 1), (None, "ähm", 1)], "item_id string, text string, rank int")
    out = [(r.item_id, r["rank"], r.doc_id) for r in search(df, items).collect()]
    assert sorted(out, key=str) == sorted([("c", 1, 4), ("c", 2, 4), ("c", 3, 5), (None, 1, 6)], key=str)
    assert search(df.limit(0), items).collect() == [] and search(df, items.limit(0)).collect() == []
