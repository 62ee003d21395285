import math
import random

import numpy as np

from chartline.llm.quality_trees import DECISION, document_scores, score_documents, text_statistics, train, train_on_labels
from tests.conftest import data_dir


def labelled(spark):
    """Made-up documents: good ones vary their words, bad ones repeat them or shout."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = " ".join(rng.choices(words, k=rng.randint(20, 90))) + "."
        if i % 4 == 0:
            text = text.upper() + "!!"
        elif i % 4 == 1:
            text = " ".join(w for w in text.split()[:4] for _ in range(12))
        rows.append((i, text, int(i % 4 > 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_held_out_accuracy(spark):
    df = labelled(spark)
    model = train_on_labels(df, df.where("doc_id < 400"))
    out = score_documents(df.where("doc_id >= 400"), model).join(df, "doc_id").collect()
    assert len(out) == 200 and sum((r.score >= DECISION) == bool(r.quality) for r in out) >= 196


def test_batches_follow_the_same_paths_as_single_rows():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 6))
    model = train(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float), trees=30, depth=3)

    def walk(row):
        total = model.base
        for feature, limit, value in zip(model.feature, model.limit, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(model.score(rows), [walk(r) for r in rows])
    assert np.mean((model.score(rows) >= 0.5) == (rows[:, 0] * rows[:, 1] > 0)) > 0.9


def test_every_given_document_is_scored(spark):
    out = document_scores(spark, data_dir("sf0.01")).collect()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").collect()}
    assert len(out) == spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").count()
    held = [(labels[r.doc_id], r.predicted) for r in out if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)


def test_odd_rows(spark):
    df = labelled(spark)
    model = train_on_labels(df, df)
    rows = [(1, None, 0.5), (2, "", None), (None, "é 😀", None), (3, "ab cd " * 300000, None), (3, " \n\n", None), (3, " \n\n", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    out = score_documents(odd, model).collect()
    assert sorted(str(r.doc_id) for r in out) == sorted(str(r[0]) for r in rows)
    assert all(0 <= r.score <= 1 for r in out)
    assert not text_statistics(None).any() and np.isfinite(text_statistics("a")).all()
    assert score_documents(odd.limit(0), model).collect() == []
    unlabelled = train_on_labels(df, df.limit(0))
    assert {r.score for r in score_documents(odd, unlabelled).collect()} == {0.5}
    one_kind = train_on_labels(df, df.where("quality = 1"))
    assert len({round(r.score, 9) for r in score_documents(df, one_kind).collect()}) == 1
