import hashlib

import tiktoken

from chartline.llm.byte_bpe import PATTERN, decode_documents, default_ranks, document_tokens, encode_documents
from tests.conftest import data_dir


def whole_text_encoding():
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=default_ranks(), special_tokens={})


def test_all_documents_match_whole_text_encoding(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    encoding = whole_text_encoding()
    out = document_tokens(spark, data_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in out) == sorted(texts)
    for r in out:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_round_trip_of_odd_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", "y"),
        (3, "  two  spaces\n\n\tand more   ", None),
        (3, "  two  spaces\n\n\tand more   ", None),
        (4, "don't can't 'll ''s 😀👍🏽 नमस्ते <|endoftext|> \x00 \x85x", None),
        (None, "a" * 3000 + " word" * 100000, None),
        (5, "!" * 500, None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoding, ranks = whole_text_encoding(), default_ranks()
    # Small blocks, so that documents and words spread over many of them.
    out = decode_documents(encode_documents(df, ranks, block_chars=40), ranks).collect()
    found = sorted(((r.doc_id, list(r.ids), bytes(r.decoded)) for r in out), key=str)
    expected = [(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert found == sorted(expected, key=str)
    assert encode_documents(df.limit(0), ranks).collect() == []
