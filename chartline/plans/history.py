"""Reports over the current and history chart tables.

Every row is labelled with its chart week: the Friday whose 17:00
America/Chicago cut-off is the first one strictly after the row's
``load_timestamp`` (read as UTC).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.functions.dates import week_ending
from chartline.operators.latest import desc, desc_time, first_by
from chartline.operators.ranking import dense_top_k
from chartline.schemas import CHART_COLUMNS
from chartline.session import cut_lineage, new_workdir, read_table

ARTIST_SEPARATOR = ", "


def with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week_ending", week_ending(F.col("load_timestamp")))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_week(read_table(spark, data_dir, "chart_history"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_week(read_table(spark, data_dir, "chart_current"))


def artist_names(artists) -> "F.Column":
    """Names split from the chart's artist text; '' and NULL give no names."""
    return F.filter(F.split(F.coalesce(artists, F.lit("")), ARTIST_SEPARATOR, -1), lambda x: x != "")


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct history rows over all eight columns, with how many copies each had.

    The history table is rewritten without repeated rows: the distinct rows
    go to a fresh history table (partitioned by archive batch, with chart
    weeks) under the shared checkpoint folder.
    """
    from chartline.sources.tables import TableStore

    h = read_table(spark, data_dir, "chart_history")
    counts = cut_lineage(h.groupBy(*CHART_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")))
    store = TableStore(spark, new_workdir(spark, "history-dedup"))
    store.reset("chart_history")
    store.append("chart_history", with_week(counts.select(*CHART_COLUMNS)).withColumn("archive_id", F.lit("deduplicated")))
    return counts


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct tracks and distinct transform runs per chart week."""
    h = _history(spark, data_dir)
    distinct_rows = h.groupBy("week_ending", *CHART_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_week = distinct_rows.groupBy("week_ending").agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct("track_id").alias("n_tracks"),
        F.countDistinct("load_timestamp").alias("n_runs"),
    )
    return per_week.select("week_ending", F.col("n_rows").cast("bigint"), "n_distinct_rows", "n_tracks", "n_runs")


def weeks_on_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, the chart weeks it appears in across history and the current table."""
    both = _history(spark, data_dir).select("track_id", "week_ending").unionByName(
        _current(spark, data_dir).select("track_id", "week_ending")
    )
    weeks = both.where(F.col("track_id").isNotNull()).distinct()
    return weeks.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
    )


def weekly_popularity(history: DataFrame) -> DataFrame:
    """(track_id, week_ending, popularity): the row with the latest load time that week wins.

    Ties on load time take the largest popularity.
    """
    rows = with_week(history).where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    return first_by(
        rows,
        ["track_id", "week_ending"],
        [desc_time(F.col("load_timestamp")), desc(F.col("popularity"))],
        ["popularity"],
    )


def popularity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's weekly popularity beside its previous charting week's."""
    from pyspark.sql import Window

    wp = weekly_popularity(read_table(spark, data_dir, "chart_history"))
    w = Window.partitionBy("track_id").orderBy("week_ending")
    out = wp.withColumns(
        {"previous_week": F.lag("week_ending").over(w), "previous_popularity": F.lag("popularity").over(w)}
    )
    return out.select(
        "track_id",
        "week_ending",
        "popularity",
        "previous_week",
        "previous_popularity",
        (F.col("popularity") - F.col("previous_popularity")).alias("change"),
    )


def popularity_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Tracks with dense popularity rank <= k in each chart week (largest popularity that week)."""
    h = _history(spark, data_dir).where(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    best = h.groupBy("week_ending", "track_id").agg(F.max("popularity").alias("popularity"))
    ranked = dense_top_k(best, ["week_ending"], "popularity", k)
    return ranked.select("week_ending", "track_id", "popularity", F.col("rank").cast("int"))


def _distinct_history_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_table(spark, data_dir, "chart_history").distinct()
    return with_week(h).withColumn("artist", F.explode(F.array_distinct(artist_names(F.col("artists")))))


def artist_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist name: distinct tracks, chart weeks and distinct history rows naming it."""
    named = _distinct_history_with_names(spark, data_dir)
    return named.groupBy("artist").agg(
        F.countDistinct("track_id").alias("n_tracks"),
        F.countDistinct("week_ending").alias("n_weeks"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def artist_weekly_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Artists with dense rank <= k by distinct charting tracks in each week."""
    h = _history(spark, data_dir)
    named = h.select("week_ending", "track_id", F.explode(F.array_distinct(artist_names(F.col("artists")))).alias("artist"))
    counts = named.groupBy("week_ending", "artist").agg(F.countDistinct("track_id").alias("n_tracks"))
    ranked = dense_top_k(counts, ["week_ending"], "n_tracks", k)
    return ranked.select("week_ending", "artist", "n_tracks", F.col("rank").cast("int"))


def current_vs_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """This week's tracks against the last archived week: new, gone or stayed."""
    h = _history(spark, data_dir)
    last_week = h.select(F.max("week_ending")).scalar()
    before = (
        h.where((F.col("week_ending") == last_week) & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max("popularity").alias("popularity_before"))
    )
    now = (
        read_table(spark, data_dir, "chart_current")
        .where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.max("popularity").alias("popularity_now"))
    )
    both = now.withColumn("in_now", F.lit(True)).join(
        before.withColumn("in_before", F.lit(True)), "track_id", "full_outer"
    )
    status = (
        F.when(F.col("in_now") & F.col("in_before"), "stayed").when(F.col("in_now"), "new").otherwise("gone")
    )
    return both.select("track_id", status.alias("status"), "popularity_now", "popularity_before")


def release_age(spark: SparkSession, data_dir: str, fresh_days: int = 28) -> DataFrame:
    """Per chart week: distinct tracks, mean days since release and fresh releases."""
    h = _history(spark, data_dir).where(F.col("track_id").isNotNull() & F.col("release_date").isNotNull())
    per_track = h.groupBy("week_ending", "track_id").agg(F.min("release_date").alias("release_date"))
    aged = per_track.withColumn("age", F.datediff("week_ending", "release_date"))
    return aged.groupBy("week_ending").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("age").alias("avg_age_days"),
        F.count(F.when(F.col("age") <= fresh_days, 1)).alias("n_fresh"),
    )


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks per whole minute of their duration text (NULL included)."""
    h = read_table(spark, data_dir, "chart_history").where(F.col("track_id").isNotNull())
    minutes = F.split(F.col("song_duration_mins"), ":", -1)[1].cast("int")
    return (
        h.select(minutes.alias("minutes"), "track_id")
        .groupBy("minutes")
        .agg(F.countDistinct("track_id").alias("n_tracks"))
    )


def rollover_rows(current: DataFrame, history: DataFrame) -> DataFrame:
    """The rolled-over history: history plus every current row, with chart weeks."""
    return with_week(history.select(*CHART_COLUMNS).unionByName(current.select(*CHART_COLUMNS)))


def artist_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's longest run of consecutive chart weeks with at least one charting track.

    Weeks without any chart row break no run.  Of equally long runs the
    earliest counts.
    """
    rows = _history(spark, data_dir).unionByName(_current(spark, data_dir))
    charted = rows.where(F.col("track_id").isNotNull()).select(
        F.explode(artist_names(F.col("artists"))).alias("artist"), "week_ending"
    )
    # One row per chart week, so the numbering is small however large the tables are.
    weeks = rows.select("week_ending").distinct().withColumn("week", F.row_number().over(Window.orderBy("week_ending")))
    turn = F.row_number().over(Window.partitionBy("artist").orderBy("week"))
    runs = (
        charted.distinct()
        .join(weeks, "week_ending")
        .withColumn("run", F.col("week") - turn)
        .groupBy("artist", "run")
        .agg(F.count(F.lit(1)).alias("n"), F.min("week_ending").alias("first"), F.max("week_ending").alias("last"))
    )
    longest = runs.groupBy("artist").agg(F.min(F.struct((-F.col("n")).alias("n"), "first", "last")).alias("r"))
    return longest.select(
        "artist",
        (-F.col("r.n")).cast("int").alias("longest_streak"),
        F.col("r.first").alias("streak_start"),
        F.col("r.last").alias("streak_end"),
    )
