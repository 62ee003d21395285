"""Physical plan checks: shuffles, Python evaluation and scan pruning."""

import datetime as dt

from pyspark.sql import functions as F

from chartline.plans import charts, history, raw_reports
from chartline.plans.transform import chart_rows
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transform_has_one_exchange_and_no_python(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_tracks.parquet")
        plan = _plan(chart_rows(raw, dt.datetime(2024, 1, 1)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
    assert "ReadSchema: struct<track:string>" in plan


def test_backfill_range_filter_reaches_the_scan(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_tracks.parquet")
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    sel = raw.where((F.col("load_date") >= F.lit(start)) & (F.col("load_date") < F.lit(end)))
    plan = _plan(chart_rows(sel, dt.datetime(2024, 5, 1)))
    assert "PushedFilters: [IsNotNull(load_date), GreaterThanOrEqual(load_date" in plan


def test_history_reports_read_only_needed_columns(spark):
    plan = _plan(history.duration_histogram(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<track_id:string,song_duration_mins:string>" in plan


def test_load_volume_has_no_python(spark):
    assert "Python" not in _plan(raw_reports.load_volume(spark, data_dir("sf0.01")))


def test_sql_form_of_the_transform_matches_the_dataframe_form(spark):
    from chartline.plans.transform import chart_rows_sql
    from tests.helpers import bag

    for scale in ("sf0.01", "odd"):
        raw = spark.read.parquet(f"{data_dir(scale)}/raw_tracks.parquet")
        via_sql = chart_rows_sql(spark, raw).collect()
        via_df = chart_rows(raw, dt.datetime(2024, 1, 1)).drop("load_timestamp").collect()
        assert bag(via_sql) == bag(via_df)


def test_chart_reports_carry_no_track_texts(spark):
    for report in (charts.positions, charts.page_assembly):
        assert "element" not in _plan(report(spark, data_dir("sf0.01")))


def test_weekly_credit_shares_need_no_join(spark):
    assert "Join" not in _plan(raw_reports.artist_credit_share_weekly(spark, data_dir("sf0.01")))
