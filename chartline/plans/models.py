"""Forecasts and classifiers over the chart history.

Features are built with window functions over one row per (track, week), so
each track's window holds only its charting weeks.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.plans.history import weekly_popularity, with_week
from chartline.session import read_table

SMOOTHING_GRID = [i / 20 for i in range(21)]


def _popularity_features(weekly: DataFrame) -> DataFrame:
    """Per (track, week): the last earlier weekly popularity and the mean of all earlier ones."""
    w = Window.partitionBy("track_id").orderBy("week_ending")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return weekly.withColumns(
        {
            "last": F.lag("popularity").over(w),
            "mean_prev": F.avg("popularity").over(before),
            "n_prev": F.count("popularity").over(before),
        }
    )


def popularity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each track's popularity in the last archived week from earlier weeks.

    The forecast blends the last weekly value with the mean of all earlier
    weekly values, last + k * (mean - last).  The blend weight k is chosen on
    the training weeks (every week before the last) by the smallest mean
    absolute error; k = 0 is the naive last-value forecast.
    """
    weekly = weekly_popularity(read_table(spark, data_dir, "chart_history"))
    feats = _popularity_features(weekly).where(F.col("last").isNotNull()).persist()
    last_week = weekly.select(F.max("week_ending")).scalar()
    train = feats.where(F.col("week_ending") < last_week)
    errors = train.agg(
        *[
            F.avg(F.abs(F.col("last") + k * (F.col("mean_prev") - F.col("last")) - F.col("popularity"))).alias(f"e{i}")
            for i, k in enumerate(SMOOTHING_GRID)
        ]
    ).first()
    scores = [(errors[f"e{i}"], k) for i, k in enumerate(SMOOTHING_GRID) if errors[f"e{i}"] is not None]
    k = min(scores)[1] if scores else 0.0
    test = feats.where(F.col("week_ending") == last_week)
    out = test.select(
        "track_id",
        (F.col("last") + k * (F.col("mean_prev") - F.col("last"))).cast("double").alias("predicted"),
        F.col("popularity").alias("actual"),
    )
    return out


def _survival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (track, charting week) with history features and the next-week label."""
    h = with_week(read_table(spark, data_dir, "chart_history")).where(F.col("track_id").isNotNull())
    per = h.groupBy("track_id", "week_ending").agg(
        F.max("popularity").alias("popularity"), F.count(F.lit(1)).alias("n_rows")
    )
    weeks = h.select("week_ending").distinct()
    wk = Window.orderBy("week_ending")
    # The list of weeks present is one row per week, tiny next to the data.
    weeks = weeks.withColumns({"week_idx": F.row_number().over(wk), "next_week": F.lead("week_ending").over(wk)})
    rows = per.join(weeks, "week_ending")
    w = Window.partitionBy("track_id").orderBy("week_idx")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns(
        {
            "prev_idx": F.lag("week_idx").over(w),
            "next_idx": F.lead("week_idx").over(w),
            "weeks_so_far": F.count(F.lit(1)).over(upto),
            "first_idx": F.min("week_idx").over(upto),
        }
    )
    rows = rows.withColumn("run_start", F.when(F.col("prev_idx") == F.col("week_idx") - 1, 0).otherwise(1))
    rows = rows.withColumn("run_id", F.sum("run_start").over(upto))
    wr = Window.partitionBy("track_id", "run_id").orderBy("week_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("streak", F.count(F.lit(1)).over(wr))
    return rows.select(
        "track_id",
        "week_ending",
        "week_idx",
        F.coalesce(F.col("popularity"), F.lit(0)).cast("double").alias("popularity"),
        F.col("weeks_so_far").cast("double").alias("weeks_so_far"),
        F.col("streak").cast("double").alias("streak"),
        (F.col("week_idx") - F.col("first_idx")).cast("double").alias("age_weeks"),
        (F.col("prev_idx") == F.col("week_idx") - 1).cast("double").alias("was_last_week"),
        F.col("n_rows").cast("double").alias("n_rows"),
        F.coalesce(F.col("next_idx") == F.col("week_idx") + 1, F.lit(False)).alias("stayed"),
        F.col("next_week").isNotNull().alias("has_next"),
    ).fillna({"was_last_week": 0.0})


FEATURES = ["popularity", "weeks_so_far", "streak", "age_weeks", "was_last_week", "n_rows"]


BLEND_GRID = [0.0, 0.25, 0.5, 0.75, 1.0]
# Training weeks held out (latest first) to choose the blend weight.
HOLDOUT_WEEKS = 4


def _fit(train: DataFrame):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    ).fit(train)


def _stay_probability(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_model", vector_to_array(F.col("probability"))[1])


def _log_loss(p, y):
    clipped = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return F.avg(-F.when(y, F.log(clipped)).otherwise(F.log(1 - clipped)))


def survival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a track charting in the second-to-last week charts again in the last.

    A logistic regression on the track's popularity, weeks charted so far,
    current streak, age on the chart and weekly row count, trained on every
    earlier (track, week) whose next week is known.  Its probabilities are
    blended with the training stay rate; the blend weight is chosen on the
    last few training weeks, held out from a first fit, so a model that does
    not beat the plain rate there falls back to it.
    """
    rows = _survival_features(spark, data_dir).persist()
    weeks = [
        r["week_ending"]
        for r in rows.select("week_ending").distinct().orderBy(F.col("week_ending").desc()).limit(2 + HOLDOUT_WEEKS).collect()
    ]
    if len(weeks) < 2:
        return rows.limit(0).select("track_id", F.lit(0.5).alias("p_stay"), "stayed")
    v = weeks[1]
    labelled = rows.where(F.col("has_next")).withColumn("label", F.col("stayed").cast("double"))
    train = labelled.where(F.col("week_ending") < v)
    test = rows.where(F.col("week_ending") == v)
    rate = train.select(F.avg("label")).first()[0]
    if rate is None or rate in (0.0, 1.0):
        return test.select("track_id", F.lit(0.5 if rate is None else rate).alias("p_stay"), "stayed")
    weight = 1.0
    if len(weeks) >= 3:
        holdout = weeks[2:]
        early = labelled.where(F.col("week_ending") < min(holdout))
        early_rate = early.select(F.avg("label")).first()[0]
        if early_rate is not None and 0.0 < early_rate < 1.0:
            checked = labelled.where(F.col("week_ending").isin(holdout))
            scored = _stay_probability(_fit(early), checked)
            losses = scored.agg(
                *[
                    _log_loss(a * F.col("p_model") + (1 - a) * early_rate, F.col("stayed")).alias(f"l{i}")
                    for i, a in enumerate(BLEND_GRID)
                ]
            ).first()
            if all(losses[f"l{i}"] is not None for i in range(len(BLEND_GRID))):
                weight = min((losses[f"l{i}"], a) for i, a in enumerate(BLEND_GRID))[1]
    scored = _stay_probability(_fit(train), test)
    p = weight * F.col("p_model") + (1 - weight) * F.lit(rate)
    return scored.select("track_id", p.alias("p_stay"), "stayed")
