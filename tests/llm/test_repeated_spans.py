import random
from collections import defaultdict

import pyarrow as pa

from chartline.llm.repeated_spans import _anchor_rows, document_spans, remove_repeated
from tests.conftest import data_dir

LENGTH = 200


def brute_force(texts):
    """Removed spans and remaining bytes of each text, from a table of every 200-byte string."""
    raws = [(t or "").encode() for t in texts]
    starts = defaultdict(int)
    for raw in raws:
        for i in range(len(raw) - LENGTH + 1):
            starts[raw[i : i + LENGTH]] += 1
    out = []
    for raw in raws:
        spans = []
        for i in range(len(raw) - LENGTH + 1):
            if starts[raw[i : i + LENGTH]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + LENGTH
                else:
                    spans.append([i, i + LENGTH])
        kept, at = b"", 0
        for a, b in spans:
            kept, at = kept + raw[at:a], b
        out.append((len(raw), [tuple(s) for s in spans], kept + raw[at:]))
    return out


def made_up(rng, size):
    return "".join(rng.choice("abcdefgh é\n") for _ in range(size))


def test_matches_brute_force(spark):
    rng = random.Random(5)
    passages = [made_up(rng, n) for n in (190, 199, 200, 201, 230, 300, 450, 900)]
    texts = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            p = rng.choice(passages)
            cut = rng.randrange(0, 40)
            parts += [made_up(rng, rng.randrange(0, 250)), p[cut : len(p) - rng.randrange(0, 40)]]
        texts.append("".join(parts))
    texts += [made_up(rng, 500)] * 2 + ["ab" * 300, "x" * 1000, made_up(rng, 199), "", None]
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in remove_repeated(df).collect()}
    assert out == dict(enumerate(brute_force(texts)))


def test_given_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    expected = {d.doc_id: (n, sum(b - a for a, b in s), len(s)) for d, (n, s, _) in zip(docs, brute_force([d.text for d in docs]))}
    out = document_spans(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in out} == expected


def test_odd_rows(spark):
    rng = random.Random(6)
    long = "".join(f"{rng.randrange(10**9)} " for _ in range(250_000))  # longer than one piece
    once = made_up(rng, 400)
    rows = [(1, long, "x"), (2, long[1_048_000:1_049_500], "x"), (None, once, None), (3, once + "!", None), (3, None, None), (3, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node string")
    out = sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans]) for r in remove_repeated(df).collect()), key=str)
    size = len(once.encode())
    assert out == sorted(
        [
            (1, len(long), [(1_048_000, 1_049_500)]),
            (2, 1500, [(0, 1500)]),
            (None, size, [(0, size)]),
            (3, size + 1, [(0, size)]),
            (3, 0, []),
            (3, 0, []),
        ],
        key=str,
    )
    assert remove_repeated(df.limit(0)).collect() == []


def test_copies_in_one_task_are_searched_once():
    text = made_up(random.Random(7), 500)
    batch = pa.RecordBatch.from_pydict({"node": [1, 1, 2, 1], "text": [text, text, text[:300], text]})
    assert [b.column("node")[0].as_py() for b in _anchor_rows([batch, batch])] == [1, 2]
