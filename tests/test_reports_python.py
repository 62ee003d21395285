"""Jobs whose answers are recomputed here in plain Python from the same tables."""

import datetime as dt
import json
import re
import unicodedata
import uuid

import pyarrow.parquet as pq
import pytest

from chartline.plans import capture_reports, raw_reports, snapshots
from chartline.plans.charts import page_snapshot_files
from tests.conftest import data_dir


def _table(scale, name):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def _canon(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_groups_match_python(spark, scale):
    groups = {}
    for row in _table(scale, "raw_tracks"):
        doc = _loads(row["track"])
        t = doc.get("track") if isinstance(doc, dict) else None
        if not isinstance(t, dict) or not isinstance(t.get("name"), str) or not isinstance(t.get("id"), str):
            continue
        norm = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t["name"]).lower()).strip()
        g = groups.setdefault(norm, (set(), set()))
        g[0].add(t["id"])
        g[1].add(t["name"])
    expected = {k: (len(ids), sorted(ids), len(names)) for k, (ids, names) in groups.items() if len(ids) >= 2}
    got = {
        r["norm_title"]: (r["n_track_ids"], r["track_ids"], r["n_variants"])
        for r in raw_reports.normalized_title_groups(spark, data_dir(scale)).collect()
    }
    assert got == expected


def _kept_pages(scale):
    kept = {}
    for c in _table(scale, "playlist_captures"):
        body = _loads(c["body"])
        if c["http_status"] != 200 or not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        key = (c["playlist_id"], c["requested_at"].date(), body.get("offset"))
        rank = (-c["requested_at"].timestamp(), c["capture_id"])
        if key not in kept or rank < kept[key][0]:
            kept[key] = (rank, c, body)
    return kept


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_file_elements_match_python(spark, scale):
    kept = _kept_pages(scale)
    markets = {}
    for (pl, day, off), (_, c, _) in sorted(kept.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[0][2] is not None, kv[0][2] or 0)):
        markets.setdefault((pl, day), c["market"])
    expected = []
    for (pl, day, off), (_, c, body) in kept.items():
        name = f"chart_{(markets[(pl, day)] or 'global').lower()}_{day.isoformat()}.json"
        for i, item in enumerate(body["items"]):
            track = item.get("track") if isinstance(item, dict) else None
            pos = None if off is None else off + i + 1
            expected.append((pl, day, name, pos, json.dumps({"track": track}, sort_keys=True)))
    got = [
        (r["playlist_id"], r["snapshot_date"], r["file_name"], r["position"], _canon(r["element"]))
        for r in page_snapshot_files(spark, data_dir(scale)).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_response_items_and_union_match_python(spark, scale):
    expected = []
    for c in _table(scale, "playlist_captures"):
        body = _loads(c["body"])
        if not isinstance(body, dict) or not isinstance(body.get("items"), list):
            continue
        off = body.get("offset")
        for i, item in enumerate(body["items"]):
            track = item.get("track") if isinstance(item, dict) else None
            expected.append((c["capture_id"], i, None if off is None else off + i + 1, json.dumps({"track": track}, sort_keys=True)))
    got = [
        (r["capture_id"], r["pos"], r["chart_position"], _canon(r["element"]))
        for r in capture_reports.items(spark, data_dir(scale)).collect()
    ]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    union = snapshots.union_snapshots(spark, data_dir(scale))
    by_source = {r[0]: r[1] for r in union.groupBy("source").count().collect()}
    assert by_source["capture"] == len(expected)


def test_audit_columns_stamp_fresh_ids(spark):
    raw = _table("sf0.01", "raw_tracks")
    out = snapshots.audit_columns(spark, data_dir("sf0.01")).collect()
    assert len(out) == len(raw)
    assert sorted(r["track"] for r in out) == sorted(r["track"] for r in raw)
    ids = [r["row_id"] for r in out]
    assert len(set(ids)) == len(ids)
    assert not set(ids) & {r["row_id"] for r in raw}
    assert all(uuid.UUID(i).version == 4 and i == i.lower() and len(i) == 36 for i in ids)
    assert len({r["load_date"] for r in out}) == 1
    assert isinstance(out[0]["load_date"], dt.datetime)


def test_flagged_records_reach_the_quarantine(spark, scratch):
    import os

    raw = spark.read.parquet(f"{data_dir('odd')}/raw_tracks.parquet")
    target = os.path.join(scratch, "quarantine")
    result = raw_reports.quarantine_records(raw, target)
    flagged = {r["row_id"]: r["reason"] for r in result.collect() if r["reason"] != "ok"}
    stored = spark.read.parquet(target).collect()
    assert {r["row_id"]: r["reason"] for r in stored} == flagged
    assert flagged
    texts = {r["row_id"]: r["track"] for r in raw.collect()}
    assert all(r["track"] == texts[r["row_id"]] for r in stored)
