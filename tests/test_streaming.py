"""Streaming jobs: restarts, idle triggers and equality with the batch answers."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from chartline.plans.load import LOAD_LAYOUTS, raw_rows
from chartline.schemas import CHART_SCHEMA, RAW_SCHEMA
from chartline.sources.tables import TableStore
from chartline.streaming.ingest import run_ingest


def _land(root, rel, elements, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps(elements))
    os.utime(path, (mtime, mtime))


def _doc(track_id, name="x"):
    # Made-up minimal track wrappers.
    return {"track": {"id": track_id, "name": name, "artists": [{"name": "a"}]}}


def test_small_files_share_a_batch(spark, scratch):
    for i in range(5):
        _land(f"{scratch}/stage", f"chart_us_2024-01-0{i + 1}.json", [_doc(str(i))], 1_700_000_000 + i)
    for limit, batches in ((2**20, 1), (1, 5)):
        store = TableStore(spark, f"{scratch}/{limit}", LOAD_LAYOUTS)
        run_ingest(spark, f"{scratch}/stage", store, f"{scratch}/{limit}/ck", max_bytes_per_trigger=limit)
        assert (store.count("raw_tracks"), store.read("raw_tracks").select("load_id").distinct().count()) == (5, batches)


def test_auto_ingest_loads_each_file_once_across_restarts(spark, scratch):
    stage = os.path.join(scratch, "stage")
    store = TableStore(spark, os.path.join(scratch, "tables"), LOAD_LAYOUTS)
    ck = os.path.join(scratch, "ck")
    _land(stage, "p/chart_us_2024-01-01.json", [_doc("a"), _doc("b")], 1_700_000_000)
    _land(stage, "p/chart_us_2024-01-02.json", [_doc("c")], 1_700_000_100)
    run_ingest(spark, stage, store, ck, max_files_per_trigger=1)
    assert store.count("raw_tracks") == 3
    # Idle restart adds nothing; a late file and a cut-off file arrive next.
    run_ingest(spark, stage, store, ck)
    assert store.count("raw_tracks") == 3
    _land(stage, "p/chart_us_2023-12-20.json", [_doc("d"), {"track": None}], 1_700_000_200)
    with open(os.path.join(stage, "p/chart_us_2024-01-03.json"), "w") as fh:
        fh.write('[{"track": {"id": "e"')
    _land(stage, "p/chart_us_2024-01-04.json.tmp", [_doc("z")], 1_700_000_300)
    run_ingest(spark, stage, store, ck)
    rows = raw_rows(store).collect()
    assert len(rows) == 5
    assert {(r["source_path"], r["pos"]) for r in rows} == {
        ("p/chart_us_2024-01-01.json", 0),
        ("p/chart_us_2024-01-01.json", 1),
        ("p/chart_us_2024-01-02.json", 0),
        ("p/chart_us_2023-12-20.json", 0),
        ("p/chart_us_2023-12-20.json", 1),
    }
    assert len({r["row_id"] for r in rows}) == 5
    malformed = store.read("load_log").where(F.col("status") == "malformed").select("path").collect()
    assert [r["path"] for r in malformed] == ["p/chart_us_2024-01-03.json"]


def _raw_batch(spark, path, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(path)
