"""The load, transform and rollover lifecycle on a small made-up staged file."""

import json
import os

import pytest
from pyspark.sql import functions as F

from chartline.plans import chart_tables
from chartline.plans.transform import chart_rows
from chartline.schemas import CHART_COLUMNS
from chartline.sources.tables import run_id_of

# Invented chart documents covering repeats, a changed popularity, distinct and
# code-point-ordered artists, a null name, a partial date, missing fields, an
# empty artist list and a null track.
GOLDEN = [
    {"track": {"id": "t1", "name": "Paper Moons", "popularity": 90, "duration_ms": 200000, "track_number": 1,
               "album": {"release_date": "2023-05-12"}, "artists": [{"name": "Vale"}], "track": True, "unlisted": 1}},
    {"track": {"id": "t1", "name": "Paper Moons", "popularity": 90, "duration_ms": 200000, "track_number": 1,
               "album": {"release_date": "2023-05-12"}, "artists": [{"name": "Vale"}]}},
    {"track": {"id": "t1", "name": "Paper Moons", "popularity": 88, "duration_ms": 200000, "track_number": 1,
               "album": {"release_date": "2023-05-12"}, "artists": [{"name": "Vale"}]}},
    {"track": {"id": "t2", "name": "Low Tide", "popularity": 75, "duration_ms": 180000, "track_number": 4,
               "album": {"release_date": "1994"},
               "artists": [{"name": "Zed"}, {"name": "Écho"}, {"name": "ash"}, {"name": "Zed"}, {"name": None}]}},
    {"track": {"id": "t3", "name": "Sparse", "popularity": None, "artists": [{}]}},
    {"track": {"id": "t4", "name": "No Artists", "artists": []}},
    {"track": None},
]

EXPECTED = {
    ("Paper Moons", "Vale", "t1", 90, "00:03:33", 1, "2023-05-12"),
    ("Paper Moons", "Vale", "t1", 88, "00:03:33", 1, "2023-05-12"),
    ("Low Tide", "Zed, ash, Écho", "t2", 75, "00:03:30", 4, "1994-01-01"),
    ("Sparse", "", "t3", None, None, None, None),
}


def _write(root, rel, text, mtime=None):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


def _rows(df):
    out = set()
    for r in df.select(*CHART_COLUMNS[:-1]).collect():
        d = r.asDict()
        d["release_date"] = d["release_date"].isoformat() if d["release_date"] else None
        out.add(tuple(d[c] for c in CHART_COLUMNS[:-1]))
    return out


def test_rollover_rerun_after_crash_adds_no_duplicates(spark, scratch):
    store = chart_tables.chart_store(spark, os.path.join(scratch, "tables"))
    chart_tables.setup_tables(store)
    raw = spark.createDataFrame([(json.dumps(d),) for d in GOLDEN], "track string").withColumns(
        {"row_id": F.expr("uuid()"), "load_date": F.lit("2024-01-05 10:00:00").cast("timestamp_ntz")}
    )
    rows = chart_rows(raw, chart_tables.audit.run_timestamp())
    store.append("chart_current", rows.withColumn("run_id", run_id_of(F.col("load_timestamp"))))
    # Simulate a run that wrote history and stopped before emptying the current table.
    current = store.read("chart_current").withColumns(
        {
            "week_ending": chart_tables.week_ending(F.col("load_timestamp")),
            "archive_id": F.concat(F.lit("run-"), F.col("run_id")),
        }
    )
    store.replace_partitions("chart_history", current)
    assert store.count("chart_current") == 4
    chart_tables.rollover(store)
    assert store.count("chart_history") == 4
    assert store.count("chart_current") == 0


def test_truncate_missing_table_is_no_error(spark, scratch):
    store = chart_tables.chart_store(spark, os.path.join(scratch, "tables"))
    assert store.truncate("chart_current") is False
    chart_tables.setup_tables(store)
    assert store.truncate("chart_current") is True
