"""Golden cases for the column builders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartline.functions import dates, names


def _one(spark, col, value, schema):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1994-10-29", dt.date(1994, 10, 29)),
        ("1994-10", dt.date(1994, 10, 1)),
        ("1994", dt.date(1994, 1, 1)),
        ("0000", None),
        ("0000-01-01", None),
        ("2023-02-30", None),
        ("2023-1-05", None),
        ("junk", None),
        (None, None),
    ],
)
def test_release_dates(spark, text, expected):
    assert _one(spark, dates.release_date(F.col("v")), text, "v string") == expected


@pytest.mark.parametrize(
    "ts,week",
    [
        (dt.datetime(2024, 1, 5, 22, 59, 59), dt.date(2024, 1, 5)),
        (dt.datetime(2024, 1, 5, 23, 0, 0), dt.date(2024, 1, 12)),
        (dt.datetime(2024, 3, 15, 21, 59, 59), dt.date(2024, 3, 15)),
        (dt.datetime(2024, 3, 15, 22, 0, 0), dt.date(2024, 3, 22)),
        (dt.datetime(2024, 1, 6, 3, 0, 0), dt.date(2024, 1, 12)),
        (dt.datetime(2024, 1, 1, 0, 0, 0), dt.date(2024, 1, 5)),
    ],
)
def test_week_labels(spark, ts, week):
    col = dates.week_ending(F.col("v"))
    assert _one(spark, col, ts, "v timestamp_ntz") == week


@pytest.mark.parametrize(
    "path,matches,snapshot",
    [
        ("landing/tmp/p/chart_us_50_2024-01-05.json", True, dt.date(2024, 1, 5)),
        ("landing/tmp/p/chart_us_50_2024-01-05_1.json", True, dt.date(2024, 1, 5)),
        ("landing/tmp/p/chart_us_50_2024-01-05.json.tmp", False, None),
        ("landing/tmp/p/_SUCCESS", False, None),
        ("landing/tmp/p/Chart_us_2024-01-05.json", False, dt.date(2024, 1, 5)),
        ("chart_x.json", True, None),
        ("chart_2024-02-30.json", True, None),
    ],
)
def test_stage_names(spark, path, matches, snapshot):
    df = spark.createDataFrame([(path,)], "p string")
    row = df.select(
        names.matches_glob(F.col("p")).alias("m"), names.snapshot_date_from_name(F.col("p")).alias("d")
    ).first()
    assert row["m"] is matches
    assert row["d"] == snapshot


def test_glob_translation():
    import re

    rx = re.compile(names.glob_to_regex("chart_{us,gb}_?.json"))
    assert rx.match("chart_us_1.json")
    assert rx.match("chart_gb_x.json")
    assert not rx.match("chart_fr_1.json")
    assert not rx.match("chart_us_12.json")


def test_title_normalisation(spark):
    # Made-up titles: case, no-break and doubled spaces, full-width letters.
    rows = [("Paper Moons ",), ("paper  moons",), ("ＰＡＰＥＲ moons",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(names.normalize_title(F.col("t")).alias("n"))
    assert [r["n"] for r in df.collect()] == ["paper moons", "paper moons", "paper moons", None]


def test_snapshot_file_name(spark):
    df = spark.createDataFrame([("US", dt.date(2024, 1, 5)), (None, dt.date(2024, 2, 1))], "m string, d date")
    got = [r[0] for r in df.select(names.snapshot_file_name(F.col("m"), F.col("d"))).collect()]
    assert got == ["chart_us_2024-01-05.json", "chart_global_2024-02-01.json"]


def test_named_file_writes_never_overwrite_and_reuse_identical_retries(spark, scratch):
    from chartline.sources.sink import write_named_files

    df = spark.createDataFrame([("a/x_2024-01-01.json", "[1]")], "rel_path string, text string")
    first = write_named_files(df, scratch).collect()
    again = write_named_files(df, scratch).collect()
    other = write_named_files(spark.createDataFrame([("a/x_2024-01-01.json", "[2]")], df.schema), scratch).collect()
    assert first[0]["written_path"] == again[0]["written_path"]
    assert other[0]["written_path"].endswith("a/x_2024-01-01_1.json")
    import os

    with open(os.path.join(scratch, "a/x_2024-01-01.json")) as fh:
        assert fh.read() == "[1]"


def test_run_labels_agree_between_driver_and_executors(spark):
    from chartline.sources.tables import run_id_for, run_id_of

    ts = dt.datetime(2024, 12, 27, 23, 0, 5, 123)
    got = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(run_id_of(F.col("t"))).first()[0]
    assert got == run_id_for(ts) == "20241227T230005000123"


def test_wall_clock_values_ignore_the_session_time_zone(spark):
    from chartline.functions.audit import timestamp_literal

    ts = dt.datetime(2024, 1, 5, 22, 59, 59, 5)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(
            timestamp_literal(ts).alias("t"), dates.week_ending(timestamp_literal(ts)).alias("w")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["t"] == ts
    assert row["w"] == dt.date(2024, 1, 5)


def test_keys_of_any_spelling_become_a_map(spark):
    import json

    from chartline.plans.raw_reports import documents, keys_as_map

    track = {"name": "a", "Name": "b", "we`ird.key": 1, "": None, "list": [1]}
    rows = [("1", json.dumps({"track": track})), ("2", '{"track": {}}'), ("3", '{"track": null}')]
    raw = spark.createDataFrame(rows, "row_id string, track string").selectExpr("*", "timestamp_ntz '2024-01-01' load_date")
    found = {r["row_id"]: r["keys"] for r in keys_as_map(documents(raw)).collect()}
    assert found == {"1": {"name": '"a"', "Name": '"b"', "we`ird.key": "1", "": "null", "list": "[1]"}}
