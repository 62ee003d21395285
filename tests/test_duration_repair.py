"""Repairing the history twice changes nothing more, and a failed repair changes nothing at all."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chartline.plans import duration_repair as repair
from chartline.sources.tables import TableStore


def test_reruns_and_failures(spark, scratch):
    def day(d):
        return dt.datetime(2024, 5, d)

    # Made-up minimal documents.
    loads = [(2, "1", 200000), (2, "1", 190999.0), (6, "1", 3600000), (4, "2", 61000), (1, "3", "5"), (1, "3", 1.5), (1, "3", -1)]
    rows = [(json.dumps({"track": {"id": i, "duration_ms": ms}}), day(d)) for d, i, ms in loads]
    raw = spark.createDataFrame(rows, "track string, load_date timestamp_ntz")
    store = TableStore(spark, scratch, repair.REPAIR_LAYOUT)
    history = [("1", 1), ("1", 2), ("1", 5), ("1", 7), ("1", 7), ("2", 9), ("3", 9), (None, 9)]
    stored = [(None, None, i, None, "old", None, None, day(d), None, None) for i, d in history]
    store.publish("chart_history", spark.createDataFrame(stored, repair.REPAIRED_SCHEMA))

    def durations():
        found = store.published("chart_history").select("track_id", F.day("load_timestamp"), "song_duration_mins", "old_duration")
        return sorted(map(tuple, found.collect()), key=str)

    with pytest.raises(Exception, match="lost"):
        repair.repair_history(store, raw.withColumn("track", F.raise_error(F.lit("lost")).cast("string")))
    assert {r[2] for r in durations()} == {"old"}
    right = ["00:03:10", "00:03:10", "00:03:10", "01:00:00", "01:00:00", "00:01:01", "old", "old"]
    for _ in range(2):
        repair.repair_history(store, raw)
        assert durations() == sorted(((i, d, text, "old") for (i, d), text in zip(history, right)), key=str)


def test_cost_of_a_track_grows_with_its_loads(spark):
    rows = spark.createDataFrame([("1", dt.datetime(2024, 5, 1), 5)], "track_id string, at timestamp_ntz, loaded_ms bigint")
    plan = repair.durations_at(rows, rows.drop("loaded_ms"))._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
