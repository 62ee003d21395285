"""Landing files rebuilt from raw loads: whole, once each, and all together."""

import datetime as dt
import os
from collections import Counter

import pytest

from chartline.plans import restore
from tests.conftest import data_dir
from tests.test_reconciliation import canonical, parsed


def test_given_loads_come_back_as_files(spark):
    raw = spark.read.parquet(data_dir("sf0.01") + "/raw_tracks.parquet").collect()
    out = restore.restored_landing(spark, data_dir("sf0.01")).collect()
    assert Counter((r.load_date, canonical(parsed(r.element))) for r in out) == Counter((r.load_date, canonical(parsed(r.track))) for r in raw)
    names = {(r.load_date, r.file_name) for r in out}
    assert len(names) == len({n for _, n in names}) == len({r.load_date for r in raw})
    assert all(n.startswith("chart_") and n.endswith(f"_{d:%Y-%m-%d}.json") for d, n in names)
    assert all(r.track_id == ((parsed(r.element)["track"] or {}).get("id")) for r in out)


def test_broken_text_is_reported(spark, scratch):
    rows = [("1", dt.datetime(2024, 5, 1), '{"track": null}'), ("2", dt.datetime(2024, 5, 1), '{"track": '), ("3", None, '{"track": {"id": 7}}')]
    raw = spark.createDataFrame(rows, "row_id string, load_date timestamp_ntz, track string")
    assert [r.row_id for r in restore.restore_loads(raw, scratch).collect()] == ["2"]
    out = restore.restored_elements(spark, scratch).collect()
    assert {(r.load_date, r.track_id) for r in out} == {(dt.datetime(2024, 5, 1), None), (None, "7")}
