import random

from chartline.llm.compression_toxicity import DECISION, document_toxicity, score_documents, train_on_labels, without_toxic
from tests.conftest import data_dir

SYLLABLES = "an be co do er fi go hu in ka lo me no or pa qui re si to un".split()


def made_up_document(rng, insult=None):
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(60)]
    if insult:
        words[rng.randrange(60)] = insult + rng.choice(["", "a", "ig", "en,"])
    return " ".join(words)


def labelled(spark):
    """Made-up documents; toxic ones hold one of two invented insults, inflected."""
    rng = random.Random(7)
    rows = [(i, made_up_document(rng, rng.choice(["zwerk", "blarf"]) if i % 3 == 0 else None), int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    df = labelled(spark)
    model = train_on_labels(df, df.where("doc_id < 400"))
    out = score_documents(df.where("doc_id >= 400"), model).join(df, "doc_id").collect()
    assert len(out) == 200 and all((r.score >= DECISION) == bool(r.toxic) for r in out)
    left = without_toxic(df, df.where("doc_id < 400"))
    assert left.columns == df.columns and left.where("toxic = 1").count() == 0 and left.count() == 400


def test_every_document_is_scored(spark):
    out = document_toxicity(spark, data_dir("sf0.01")).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(data_dir("sf0.01") + "/labels.parquet").collect()}
    assert len(out) == spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").count()
    held = [(labels[r.doc_id], r.predicted) for r in out if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    df = labelled(spark)
    model = train_on_labels(df, df)
    rows = [(1, None, 0.5), (2, "", None), (None, "zwerk", None), (3, "co an " * 200000 + "blarfen", None), (3, "co", None), (3, "co", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    out = [(r.doc_id, r.score >= DECISION) for r in score_documents(odd, model).collect()]
    assert sorted(out, key=str) == sorted([(1, False), (2, False), (None, True), (3, True), (3, False), (3, False)], key=str)
    assert score_documents(odd.limit(0), model).collect() == []
    unlabelled = train_on_labels(df, df.limit(0))
    assert all(r.score == 0 for r in score_documents(odd, unlabelled).collect())
    assert without_toxic(odd, df.limit(0).select("doc_id", "toxic")).count() == len(rows)
