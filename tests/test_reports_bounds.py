"""Approximate reports, models and other jobs without reference SQL, checked against exact answers."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from chartline.plans import charts, graph_reports, models, raw_reports, snapshots
from chartline.plans.load import bulk_load
from chartline.plans.raw_reports_sql import TRACK_KEYS_LIST
from tests.conftest import data_dir
from tests.helpers import duck


def _canon(text):
    return None if text is None else json.dumps(json.loads(text), sort_keys=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_tracks_within_bound(spark, scale):
    got = {r[0]: r[1] for r in raw_reports.distinct_tracks_weekly_estimate(spark, data_dir(scale)).collect()}
    weekly = raw_reports.typed_fields(spark, data_dir(scale)).join(
        raw_reports.documents(spark.read.parquet(f"{data_dir(scale)}/raw_tracks.parquet")).select("row_id", "load_date"),
        "row_id",
    )
    from chartline.functions.dates import week_ending

    exact = {
        r[0]: r[1]
        for r in weekly.where(F.col("track_id").isNotNull())
        .groupBy(week_ending(F.col("load_date")))
        .agg(F.countDistinct("track_id"))
        .collect()
    }
    assert set(got) == set(exact)
    for week, n in exact.items():
        assert got[week] == n if n < 100 else abs(got[week] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_have_valid_ranks(spark, scale):
    con = duck(data_dir(scale))
    rows = raw_reports.popularity_quantiles_weekly(spark, data_dir(scale)).collect()
    from chartline.plans.sql_fragments import RAW_DOCS, week_of

    values = con.execute(
        f"WITH d AS ({RAW_DOCS}) SELECT {week_of('load_date')} w, "
        "list(CAST(round(TRY_CAST(t ->> 'popularity' AS DOUBLE)) AS BIGINT)) FROM d "
        "WHERE TRY_CAST(t ->> 'popularity' AS DOUBLE) IS NOT NULL GROUP BY 1"
    ).fetchall()
    by_week = {w: sorted(v) for w, v in values}
    assert {r["week_ending"] for r in rows} == set(by_week)
    for r in rows:
        vals = by_week[r["week_ending"]]
        n = len(vals)
        assert r["n_values"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_artists_meet_heavy_hitter_bounds(spark, scale):
    credits = raw_reports.artist_credits(spark, data_dir(scale)).where(F.col("artist_id").isNotNull())
    exact = {r[0]: r[1] for r in credits.groupBy("artist_id").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in raw_reports.top_credited_artists(spark, data_dir(scale)).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.005 * n:
            assert a not in got
    for a, c in got.items():
        assert abs(c - exact[a]) <= 0.001 * n


def test_forecast_beats_or_equals_naive(spark):
    rows = models.popularity_forecast(spark, data_dir("sf0.01")).collect()
    assert rows
    from chartline.plans.history import weekly_popularity

    weekly = weekly_popularity(spark.read.parquet(f"{data_dir('sf0.01')}/chart_history.parquet"))
    last = weekly.select(F.max("week_ending")).first()[0]
    naive = {
        r["track_id"]: r["popularity"]
        for r in weekly.where(F.col("week_ending") < last)
        .groupBy("track_id")
        .agg(F.max_by("popularity", "week_ending").alias("popularity"))
        .collect()
    }
    mae = sum(abs(r["predicted"] - r["actual"]) for r in rows) / len(rows)
    naive_mae = sum(abs(naive[r["track_id"]] - r["actual"]) for r in rows) / len(rows)
    assert mae <= naive_mae + 1e-9


def test_survival_classifier_beats_base_rate(spark):
    import math

    rows = models.survival_classifier(spark, data_dir("sf0.01")).collect()
    assert rows
    feats = models._survival_features(spark, data_dir("sf0.01"))
    weeks = sorted({r[0] for r in feats.select("week_ending").distinct().collect()})
    train = feats.where((F.col("week_ending") < weeks[-2]) & F.col("has_next")).select("stayed").collect()
    rate = sum(1 for r in train if r[0]) / len(train)

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -math.log(p if y else 1 - p)

    model_loss = sum(loss(r["p_stay"], r["stayed"]) for r in rows) / len(rows)
    base_loss = sum(loss(rate, r["stayed"]) for r in rows) / len(rows)
    assert all(0.0 <= r["p_stay"] <= 1.0 for r in rows)
    assert model_loss <= base_loss


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_then_pivot_equals_direct_extraction(spark, scale):
    direct = raw_reports.pivot_fixed_keys(spark, data_dir(scale))
    kv = raw_reports.key_value_rows(spark, data_dir(scale))
    from chartline.operators.pivot import pivot_key_values
    from chartline.schemas import TRACK_KEYS

    pivoted = pivot_key_values(kv, ["row_id", "load_date"], TRACK_KEYS)
    assert sorted(direct.collect()) == sorted(pivoted.collect())


def test_flatten_object_matches_json_keys(spark):
    con = duck(data_dir("sf0.01"))
    expected = con.execute(
        "WITH d AS (SELECT row_id, CAST(track AS JSON) -> 'track' AS t FROM raw_tracks) "
        "SELECT row_id, unnest(json_keys(t)) AS k, t FROM d WHERE json_type(t) = 'OBJECT'"
    ).fetchall()
    exp = sorted((r, k, _canon(json.dumps(json.loads(t)[k]))) for r, k, t in expected)
    got = sorted(
        (r["row_id"], r["key"], _canon(r["value"])) for r in raw_reports.key_value_rows(spark, data_dir("sf0.01")).collect()
    )
    assert got == exp
    assert TRACK_KEYS_LIST.count("'") == 38


def test_components_and_ranks_cover_every_artist(spark):
    comps = graph_reports.collaboration_components(spark, data_dir("sf0.01")).collect()
    ranks = graph_reports.influence_rank(spark, data_dir("sf0.01")).collect()
    assert {r["artist_id"] for r in comps} == {r["artist_id"] for r in ranks}
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-9
    sizes = {}
    for r in comps:
        sizes.setdefault(r["component"], 0)
        sizes[r["component"]] += 1
        assert r["component"] <= r["artist_id"]
    assert all(r["component_size"] == sizes[r["component"]] for r in comps)


def test_near_duplicate_snapshots_are_close(spark):
    pairs = charts.near_duplicate_snapshots(spark, data_dir("sf0.01")).collect()
    for r in pairs:
        assert (r["playlist_a"], r["date_a"]) < (r["playlist_b"], r["date_b"])
        assert r["est_jaccard"] >= 0.6
