import corpus_pipeline
from chartline.llm.byte_bpe import decode_documents, default_ranks
from tests.conftest import data_dir


def test_stages_over_given_documents(spark):
    folder = data_dir("sf0.001")
    first = spark.read.parquet(folder + "/documents.parquet")
    docs, left = first, [first.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
        docs = docs.checkpoint()
        left.append(docs.count())
    assert left[0] >= left[1] > left[2] == left[3] > 0
    out = decode_documents(corpus_pipeline.run(spark, folder), default_ranks())
    texts = sorted((r.doc_id, bytes(r.decoded).decode()) for r in out.collect())
    assert texts == sorted((r.doc_id, r.text or "") for r in docs.collect())


def test_stages_keep_odd_rows_defined(spark):
    rows = [(None, None, None, "x"), (1, "", "en", None), (1, "a b c", None, "x"), (1, "a b c", None, "x"), (2, "d " * 50000, "en", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, data_dir("sf0.001"))
            assert out.count() <= 3 * len(rows)
