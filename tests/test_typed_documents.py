"""The typed table has the columns, types and values that a plain walk over the documents finds."""

import datetime as dt
import json
import os

from chartline.plans import typed_documents as typed
from chartline.session import new_workdir, read_table
from tests.conftest import data_dir
from tests.helpers import bag


def walk(value, keys=()):
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from walk(inner, keys + (key.replace(".", "\\."),))
    else:
        yield ".".join(keys), value


def type_of(values):
    values = [v for v in values if v is not None]
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return "bigint" if all(v == int(v) for v in values) else "double"
    return "array" if values and all(isinstance(v, list) for v in values) else "string"


def expected_columns(rows):
    found, n = {}, 0
    for load, text in rows:
        doc = json.loads(text) if text else None
        track = doc.get("track") if isinstance(doc, dict) else None
        if isinstance(track, dict):
            n += 1
            for name, value in walk(track):
                found.setdefault(name, []).append((load, value))
    return [
        (name, type_of([v for _, v in seen]), min(d for d, _ in seen), k := sum(v is not None for _, v in seen), n - k)
        for name, seen in found.items()
    ]


def test_new_fields_kinds_and_repeated_loads(spark):
    # Made-up documents with awkward keys and fields that change their kind.
    loads = {
        2: [{"a": 1, "b": {"c.d": True, "it's": "x", "e": {}}, "n": None}, {"a": 2.0, "A": "big"}, {}],
        1: [{"a": 1.5, "b": 7, "list": [1, {"x": 2}], "m": 1}, {"a": None, "list": None, "q?": 1e3, "^a": "k", "b`": 0, "": 4}],
        3: [{"m": "text", "late": 5, "b": {"e": {"deep": {"er": [1]}}}}, None],
    }
    rows = [(f"{d}-{i}", dt.datetime(2024, 5, d), json.dumps({"track": t})) for d, docs in loads.items() for i, t in enumerate(docs)]
    raw = spark.createDataFrame(rows, "row_id string, load_date timestamp_ntz, track string")
    root = new_workdir(spark, "typed-test")
    for day in (2, 1, 2, 3):
        typed.add_loads(spark, root, raw.where(f"day(load_date) = {day}"))
    assert bag(typed.column_report(spark, root).collect()) == bag(expected_columns([r[1:] for r in rows]))
    table = typed.typed_documents(spark, root)
    column = {c: i for i, c in enumerate(table.columns)}
    out = {r[0]: r for r in table.select(*(table[f"`{c.replace('`', '``')}`"] for c in ("row_id", "m", "late", "b.c\\.d"))).collect()}
    assert len(out) == 6 and {"a", "A", "b", "b.e.deep.er"} <= set(column)
    assert tuple(out["1-0"])[1:] == ("1", None, None)
    assert tuple(out["2-0"])[1:] == (None, None, True)
    assert tuple(out["3-0"])[1:] == ("text", 5, None)


def test_loads_added_together_share_a_folder(spark, scratch):
    # Made-up documents, loaded at forty different times.
    rows = [(str(i), dt.datetime(2024, 5, 1, 0, i), json.dumps({"track": {"a": i}})) for i in range(40)]
    raw = spark.createDataFrame(rows, "row_id string, load_date timestamp_ntz, track string")
    typed.add_loads(spark, scratch, raw)
    typed.add_loads(spark, scratch, raw.where("row_id < '2'"))
    for table in ("documents", "document_fields"):
        assert len([f for f in os.listdir(f"{scratch}/{table}") if "=" in f]) == 2
    assert sorted(r["a"] for r in typed.typed_documents(spark, scratch).collect()) == list(range(40))


def test_loads_are_read_once(spark, scratch):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # Made-up rows: repeated ids, and some without an object, a load time or a text.
    day = dt.datetime(2024, 5, 1)
    texts = [(day, '{"track": {"a": {"b": 1}}}'), (None, '{"track": {"a": null}}'), (day, '{"track": {}}'), (day, '{"track": 7}'), (day, "{"), (day, None)]
    schema = "row_id string, load_date timestamp_ntz, track string"
    raw = spark.createDataFrame([(str(i % 4), *text) for i, text in enumerate(texts)], schema).mapInArrow(counted, schema)
    typed.add_loads(spark, scratch, raw)
    assert reads.value == len(texts)
    assert bag(typed.column_report(spark, scratch).collect()) == bag([("a", "string", None, 0, 3), ("a.b", "bigint", day, 1, 2)])


def test_columns_of_raw_tracks(spark):
    for scale in ("sf0.001", "odd"):
        rows = read_table(spark, data_dir(scale), "raw_tracks").select("load_date", "track").collect()
        assert bag(typed.track_document_columns(spark, data_dir(scale)).collect()) == bag(expected_columns(rows))
