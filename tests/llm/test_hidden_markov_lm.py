import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from chartline.llm import hidden_markov_lm as lm
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), "<end>"]


def test_likelihood_equals_sum_over_all_state_paths():
    rng = np.random.default_rng(1)
    start, move, emit = (rng.random(s) for s in ((3,), (3, 3), (3, lm.CLASSES)))
    start, move, emit = start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True)
    texts = [rng.integers(0, 5, n) for n in (1, 4, 7)]
    expected = []
    for text in texts:
        total = 0.0
        for path in product(range(3), repeat=len(text) + 1):
            p = start[path[0]]
            for a, b, word in zip(path, path[1:], text):
                p *= move[a, b] * emit[b, word]
            total += p
        expected.append(math.log(total))
    sizes = np.array([len(t) for t in texts])
    assert lm.log_likelihood(np.concatenate(texts), sizes, start, move, emit) == pytest.approx(expected)


def test_long_text_equals_plain_recursion():
    rng = np.random.default_rng(2)
    start, move = np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.2, 0.8]])
    emit = rng.random((2, lm.CLASSES))
    emit /= emit.sum(1, keepdims=True)
    text, state, total = rng.integers(0, lm.CLASSES, 1000), start, 0.0
    for word in text:
        state = (state @ move) * emit[:, word]
        total, state = total + math.log(state.sum()), state / state.sum()
    assert lm.log_likelihood(text, np.array([1000]), start, move, emit)[0] == pytest.approx(total)


def test_documents_score_above_word_frequencies(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    out = lm.document_scores(spark, data_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in out) == sorted(texts)
    held = {r.doc_id for r in out if r.held_out}
    counts = Counter(t for i, text in texts.items() if i not in held for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for r in out:
        words = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    unseen = [r for r in out if r.held_out]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert sum(r.score > r.base_score for r in unseen) > 0.9 * len(unseen)


def test_training_finds_two_kinds_of_text(spark):
    rng = np.random.default_rng(3)
    kinds = [[f"w{i}a{c}" for i, c in enumerate("bcdfgh")], [f"w{i}o{c}" for i, c in enumerate("klmnpr")]]
    rows = [(i, " ".join(rng.choice(kinds[i % 2], 80)), i >= 160) for i in range(200)]
    mixed = [(1000 + i, " ".join(rng.choice(kinds[0] + kinds[1], 80)), True) for i in range(20)]
    df = spark.createDataFrame([(int(i), t, bool(h)) for i, t, h in rows + mixed], "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in lm.score_documents(df, rounds=12).collect()}
    assert min(score[i] for i in range(160, 200)) > max(score[1000 + i] for i in range(20))


def test_odd_rows(spark):
    rows = [(1, None, True, 0.5), (2, "", None, None), (None, "One one É", False, None), (3, "one " * 200000, False, None), (3, "x", True, None), (3, "x", True, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score double")
    out = lm.score_documents(df, rounds=2).collect()
    assert sorted(((r.doc_id, r.n_tokens, r.n_known) for r in out), key=str) == sorted(
        [(1, 1, 1), (2, 1, 1), (None, 4, 4), (3, 200001, 200001), (3, 2, 1), (3, 2, 1)], key=str
    )
    assert all(math.isfinite(r.score) and r.score <= 0 for r in out)
    assert lm.score_documents(df.limit(0)).collect() == []
    nothing = lm.score_documents(df.withColumn("held_out", df.doc_id == 3).where("held_out"), rounds=1).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in nothing)
