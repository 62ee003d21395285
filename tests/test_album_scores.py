"""The album summary after each load equals one computed anew, and reads only the new load."""

import datetime as dt
import json

from pyspark.sql import functions as F

from chartline.plans import album_scores
from chartline.sources.tables import TableStore


def test_loads_in_any_order_and_again(spark, scratch):
    def doc(album, track, popularity, *artists):
        # A made-up minimal track document.
        return json.dumps({"track": {"id": track, "album": {"id": album}, "popularity": popularity, "artists": [{"name": a} for a in artists]}})

    rows = [
        (2, doc("x", "1", 10, "B", "é")), (2, doc("x", "2", None)), (2, doc(None, "3", 5)),
        (1, doc("x", "1", 40, "A", None)), (1, doc("y", None, None)), (1, '{"track": null}'),
        (3, doc("x", "1", 10, "B", "é")), (3, "{broken"),
    ]
    raw = spark.createDataFrame([(dt.datetime(2024, 5, d), t) for d, t in rows], "load_date timestamp_ntz, track string")
    store = TableStore(spark, scratch, album_scores.SCORE_LAYOUT)
    anew = TableStore(spark, scratch + "/anew", album_scores.SCORE_LAYOUT)

    def load(day):
        return raw.where(F.dayofmonth("load_date") == day)

    for day in (2, 1, 2, 3):
        album_scores.add_loads(store, load(day))
    # A load that the summary covers is not read again: its text could be anything by now.
    album_scores.add_loads(store, load(1).withColumn("track", F.raise_error(F.lit("read again")).cast("string")))
    album_scores.add_loads(anew, raw)
    out = sorted(map(tuple, album_scores.scoreboard(store).collect()))
    assert out == sorted(map(tuple, album_scores.scoreboard(anew).collect()))
    assert out == [("x", 4, 2, "A, B, é", 40, 20.0, dt.datetime(2024, 5, 3)), ("y", 1, 0, "", None, None, dt.datetime(2024, 5, 1))]


def test_failure_before_publishing_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch, album_scores.SCORE_LAYOUT)
    good = spark.createDataFrame([(dt.datetime(2024, 5, 1), '{"track": {"album": {"id": "x"}}}')], "load_date timestamp_ntz, track string")
    album_scores.add_loads(store, good)
    later = good.withColumn("load_date", F.col("load_date") + F.expr("INTERVAL 1 DAY"))
    failing = later.withColumn("track", F.raise_error(F.lit("lost")).cast("string"))
    try:
        album_scores.add_loads(store, failing)
    except Exception as error:
        assert "lost" in str(error)
    assert [r.n_rows for r in album_scores.scoreboard(store).collect()] == [1]
    album_scores.add_loads(store, later)
    assert [r.n_rows for r in album_scores.scoreboard(store).collect()] == [2]
