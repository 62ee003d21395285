import random

import numpy as np

from chartline.llm.paragraph_dedup import NEAR, _shingles, cut_paragraphs, document_passages, repeated_passages
from chartline.llm.similar_sets import shingles, word_hashes
from tests.conftest import data_dir


def made_up(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_finds_planted_passages_only(spark):
    rng = random.Random(4)
    passages = [made_up(rng, 80) for _ in range(15)]
    notice = made_up(rng, 12)
    rows, planted = [], set()
    for i in range(150):
        words = made_up(rng, 100) + notice + made_up(rng, 100)
        if i < 60:
            passage = list(passages[i % 15])
            if i >= 30:
                passage[rng.randrange(80)] = "changed"
            at = rng.randrange(100)
            words[at:at] = passage
            planted.add(i)
        rows.append((i, " ".join(words)))
    out = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    found = {r.doc_id for r in out}
    assert set(range(30)) <= found <= planted
    assert len(found) >= 0.9 * len(planted)  # a changed word can hide a short passage
    assert all(r.component_id % 15 == r.doc_id % 15 for r in out)
    stays = {r.doc_id for r in out if not r.removed}
    assert set(range(15)) <= stays | {r.doc_id for r in out if r.component_id == r.doc_id}


def test_copies_among_given_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()
    texts = {}
    for d in docs:
        if d.text and len(d.text.split()) >= 60:
            texts.setdefault(d.text, []).append(d.doc_id)
    copies = {i for ids in texts.values() if len(ids) > 1 for i in ids}
    found = {r.doc_id for r in document_passages(spark, data_dir("sf0.01")).collect()}
    assert copies and copies <= found and len(found) < len(docs) / 2


def test_odd_rows(spark):
    rng = random.Random(5)
    text = " ".join(made_up(rng, 60))
    rows = [(1, None, 0), (2, "", 0), (3, text, 0), (3, text, 0), (None, text, 0), (4, "same " * 50000, 0), (5, "x", 0), (6, "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    out = [(r.doc_id, r.start, r.words, r.component_id) for r in repeated_passages(df).collect()]
    assert (3, 0, 60, 3) in out and {r[0] for r in out} <= {3, 4}
    assert repeated_passages(df.limit(0)).collect() == []


def test_one_copy_of_each_passage_stays(spark):
    rng = random.Random(12)

    def passage(name, size=80):
        return " ".join(f"{name}{rng.randrange(10**6)}" for _ in range(size))

    p, q = passage("p"), passage("q")
    df = spark.createDataFrame([(1, q), (2, f"{p} {q}"), (3, p)], "doc_id long, text string")
    kept = {1: q.split(), 2: f"{p} {q}".split(), 3: p.split()}
    for r in repeated_passages(df).where("removed").collect():
        kept[r.doc_id][r.start : r.start + r.words] = [None] * r.words
    left = {w for words in kept.values() for w in words if w}
    assert left == set(p.split()) | set(q.split())
    assert sum(w is None for words in kept.values() for w in words) > 100


def test_texts_hashed_together_are_cut_as_if_alone():
    rng = random.Random(6)
    texts = [" ".join(made_up(rng, n)) for n in (0, 1, 4, 14, 15, 300, 0, 40)] + ["a b a a " * 30]
    hashed = [word_hashes(t) for t in texts]
    expected = []
    for words in hashed:
        n = len(words)
        cuts = [i for i in range(n) if i == 0 or NEAR <= i < n - NEAR and words[i] == min(words[i - NEAR : i + NEAR + 1])]
        expected += [shingles(words[a:b]).tolist() for a, b in zip(cuts, cuts[1:] + [n])]
    words = np.concatenate(hashed)
    starts = cut_paragraphs(words, np.array([len(h) for h in hashed]))
    elements, members = _shingles(words, np.diff(starts, append=len(words)))
    assert [sorted(part.tolist()) for part in np.split(elements, np.cumsum(members)[:-1])] == expected
