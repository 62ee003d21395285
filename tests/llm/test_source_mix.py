import math

import pytest

from chartline.llm.source_mix import apply_mix, document_mix, mix_sources
from tests.conftest import data_dir


def brute_force_targets(sizes, weights=(5, 2, 1), cap=3):
    """Share all words by weight, pass on what exceeds a limit, and repeat until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(cap * sizes[s] for s in full)
        rest = sum(weight[s] for s in order if s not in full)
        target = {s: cap * sizes[s] if s in full else left * weight[s] / rest for s in order}
        over = {s for s in order if s not in full and target[s] > cap * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark):
    out = document_mix(spark, data_dir("sf0.01")).collect()
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.taken == r.copies * r.size
    expected = brute_force_targets(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= largest[s]
    again = document_mix(spark, data_dir("sf0.01")).repartition(3).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in out)


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, rate string, copies string"
    rows = [
        (1, "a b c d", "x", None, None),
        (2, None, "x", None, None),
        (3, "", None, None, None),
        (None, "a b", None, None, None),
        (4, "word " * 5000, "y", None, None),
        (5, " \t\n", "empty", None, None),
        (6, "a b", "x", None, None),
        (6, "a b", "x", None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    out = mix_sources(df).collect()
    assert len(out) == len(rows)
    assert {r.source: r.source_size for r in out} == {"x": 8, None: 2, "y": 5000, "empty": 0}
    assert all(r.copies == 0 for r in out if r.source == "empty")
    assert all(math.isfinite(r.target) for r in out)
    assert apply_mix(df).columns == df.columns
    clashing = df.selectExpr("doc_id", "text", "source", "1 AS mix_copies", "2 AS turn", "'z' AS mix_id")
    repeated = apply_mix(clashing).collect()
    assert {(r.mix_copies, r.turn, r.mix_id) for r in repeated} == {(1, 2, "z")}
    assert len(repeated) == apply_mix(df).count() > 0
    assert mix_sources(df.limit(0)).collect() == []
    assert apply_mix(df.limit(0)).collect() == []
