"""Loads, runs and tables after crashes, repaired files and late rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from chartline.plans import catalog, chart_tables, snapshots, transform
from chartline.sources.tables import TableStore

DAY = dt.datetime(2024, 5, 1)


def element(track_id, **fields):
    track = {"id": track_id, "name": f"song {track_id}", "artists": [{"id": "a", "name": "A"}], "duration_ms": 60000}
    return {"track": {**track, **fields}}


def land(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(content if isinstance(content, bytes) else json.dumps(content).encode())


@pytest.fixture()
def landing(spark, scratch):
    store = chart_tables.chart_store(spark, os.path.join(scratch, "tables"))
    chart_tables.setup_tables(store)
    return store, os.path.join(scratch, "stage")


def paths(store):
    return sorted(r["source_path"] for r in store.read("raw_tracks").select("source_path").collect())


def test_published_table_survives_a_crash(spark, scratch):
    store = TableStore(spark, scratch, {"track_catalog": (catalog.CATALOG_SCHEMA, [])})
    row = ("1", "s", "A", 1, "00:01:00", 1, None, DAY, DAY)
    rows = spark.createDataFrame([row], catalog.CATALOG_SCHEMA)
    assert store.published("track_catalog").count() == 0
    store.publish("track_catalog", rows)
    broken = rows.withColumn("track_id", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        store.publish("track_catalog", broken)
    assert [tuple(r) for r in store.published("track_catalog").collect()] == [row]


def test_late_row_between_equal_versions(spark):
    def chart(*rows):
        full = [(title, "A", "1", 5, "00:01:00", 1, None, dt.datetime(2024, 1, day)) for title, day in rows]
        return spark.createDataFrame(full, transform.CHART_SCHEMA)

    known, late = chart(("a", 1), ("a", 5)), chart(("b", 3))
    merged = catalog.merge_versions(catalog.versions(known), late, source=known)
    found = sorted((r["version"], r["song_title"], r["valid_from"].day) for r in merged.collect())
    assert found == [(1, "a", 1), (2, "b", 3), (3, "a", 5)]


def test_backfill_ranges(spark, scratch):
    rows = [(str(i), dt.datetime(2024, 1, i), json.dumps(element(str(i)))) for i in range(1, 7)]
    raw = spark.createDataFrame(rows, "row_id string, load_date timestamp_ntz, track string")
    store = TableStore(spark, scratch, transform.BACKFILL_LAYOUT)
    store.create("chart_backfill")

    def days(start, end):
        return dt.datetime(2024, 1, start), dt.datetime(2024, 1, end)

    def ids():
        return sorted(r["track_id"] for r in transform.backfilled_rows(store, *days(1, 9)).collect())

    transform.backfill_range(store, raw, *days(1, 5))
    transform.backfill_range(store, raw, *days(1, 3))  # narrower, with the same start
    transform.backfill_range(store, raw, *days(3, 7))  # overlapping
    assert ids() == ["1", "2", "3", "4", "5", "6"]
    transform.backfill_range(store, raw.where("row_id != '4'"), *days(4, 6))  # one load lost its rows
    assert ids() == ["1", "2", "3", "5", "6"]


def test_backfill_of_part_of_a_week_keeps_its_other_loads(spark, scratch):
    rows = [(str(i), dt.datetime(2024, 1, 1, i), json.dumps(element(str(i)))) for i in range(1, 7)]
    raw = spark.createDataFrame(rows, "row_id string, load_date timestamp_ntz, track string")
    store = TableStore(spark, scratch, transform.BACKFILL_LAYOUT)
    store.create("chart_backfill")
    day = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    transform.backfill_range(store, raw, *day)
    transform.backfill_range(store, raw.where("row_id != '3'"), dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 5))
    assert sorted(r["track_id"] for r in transform.backfilled_rows(store, *day).collect()) == ["1", "2", "4", "5", "6"]
    # The loads of a week share a partition, so that many loads don't make many folders.
    assert [f for f in os.listdir(store.path("chart_backfill")) if "=" in f] == ["load_week=2024-01-01"]


def test_new_row_as_old_as_the_latest_known_one(spark):
    def chart(*rows):
        full = [(title, "A", "1", 5, "00:01:00", 1, None, dt.datetime(2024, 1, day)) for title, day in rows]
        return spark.createDataFrame(full, transform.CHART_SCHEMA)

    known, new = chart(("b", 1), ("b", 5)), chart(("a", 5))
    merged = catalog.merge_versions(catalog.versions(known), new, source=known)
    found = sorted((r["version"], r["song_title"], r["valid_from"].day) for r in merged.collect())
    assert found == [(1, "b", 1), (2, "a", 5), (3, "b", 5)]


def test_undated_snapshot_files_keep_their_elements(spark, scratch):
    files = [("p/chart_us.json", '[{"track": {"id": "1"}}, {"track": null}]'), ("p/chart_us_2024-05-01.json", '[{"track": {"id": "1"}}]')]
    df = spark.createDataFrame(files, "path string, content string")
    rows = [(r["snapshot_date"], r["element"]) for r in snapshots.write_and_read_back(df, os.path.join(scratch, "a")).collect()]
    one = '{"track":{"id":"1"}}'
    assert len(rows) == 3 and set(rows) == {(None, '{"track":null}'), (None, one), (DAY.date(), one)}
    assert snapshots.write_and_read_back(df.limit(0), os.path.join(scratch, "b")).count() == 0
