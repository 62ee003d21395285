"""The chart audit keeps existing catalog tables and compares bucketed ones without a shuffle."""

import datetime as dt
import json
import uuid

from chartline.plans import chart_audit
from chartline.schemas import CHART_COLUMNS, CHART_SCHEMA
from chartline.session import new_workdir


def test_rows_on_one_side_and_a_second_run(spark):
    # Made-up minimal documents; the stored durations are what the transform gives them.
    docs = [{"id": i, "name": n, "artists": [{"name": "A"}]} for i, n in (("1", "x"), ("2", "X"), ("3", None))]
    rows = [(json.dumps({"track": d}), str(i), dt.datetime(2024, 5, 1)) for i, d in enumerate(docs + docs[:1])]
    raw = spark.createDataFrame(rows, "track string, row_id string, load_date timestamp_ntz")
    days = [dt.datetime(2024, 5, d) for d in (3, 4, 5)]
    found = chart_audit.chart_rows(raw, days[0]).where("track_id != '2'").select(*CHART_COLUMNS).collect()
    again = [(*r[:-1], days[1]) for r in found if r.track_id == "1"]
    lost = [("x", "B", "1", None, None, None, None, days[2])]
    charts = spark.createDataFrame([tuple(r) for r in found] + again + lost, CHART_SCHEMA)
    namespace, location = f"audit_{uuid.uuid4().hex}", new_workdir(spark, "audit-test")
    expected = {
        ("1", "A", "both", 2, days[0], days[1]),
        ("2", "A", "raw_only", 0, None, None),
        ("3", "A", "both", 1, days[0], days[0]),
        ("1", "B", "chart_only", 1, days[2], days[2]),
    }
    columns = ["track_id", "artists", "status", "n_chart_rows", "first_charted", "last_charted"]
    for buckets in (4, 8):  # the second run finds the tables and keeps their four buckets
        out = chart_audit.check_charts(raw, charts, namespace, location, buckets)
        assert sorted(map(tuple, out.select(*columns).collect()), key=str) == sorted(expected, key=str)
        one_sided = spark.table(f"{namespace}.one_sided")
        assert {tuple(r) for r in one_sided.select(*columns).collect()} == {r for r in expected if r[2] != "both"}
        assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    assert chart_audit.check_charts(raw.limit(0), charts.limit(0), namespace, location, 4).collect() == []
