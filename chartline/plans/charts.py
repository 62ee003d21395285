"""Chart reports built from captured playlist responses.

Pages are assembled into snapshots (see :mod:`chartline.sources.captures`);
only complete snapshots count as charts.  Comparisons between a snapshot and
the playlist's previous one join on (playlist, previous date, track), so no
playlist is ever gathered into one task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.operators.latest import asc, desc, first_by
from chartline.operators.similarity import near_duplicate_sets
from chartline.session import cut_lineage, read_table
from chartline.sources import captures as cap


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_captures")


def _complete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete snapshots with their kept pages, assembled once and materialised.

    Reports that compare snapshots read them several times (positions,
    previous dates); materialising the compact snapshot rows once avoids
    parsing every response again for each read.
    """
    return cut_lineage(cap.snapshots(_captures(spark, data_dir)).where("complete"))


def page_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per playlist and day: kept pages, item count and completeness."""
    return cap.snapshots(_captures(spark, data_dir), keep="none").drop("pages", "market")


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's chart position in every complete snapshot."""
    snaps = cap.snapshots(_captures(spark, data_dir)).where("complete")
    return _positions_of(snaps)


def _positions_of(snaps: DataFrame) -> DataFrame:
    return cap.snapshot_items(snaps).select(
        "playlist_id", "snapshot_date", "position", "track_id", "track_name", "explicit"
    )


def _track_positions(snaps: DataFrame) -> DataFrame:
    """(playlist, date, track) with the track's smallest position in that snapshot."""
    pos = _positions_of(snaps).where(F.col("track_id").isNotNull())
    return pos.groupBy("playlist_id", "snapshot_date", "track_id").agg(F.min("position").alias("position"))


def _previous_snapshots(snaps: DataFrame) -> DataFrame:
    """Each complete snapshot with the date of the playlist's previous complete snapshot.

    The window runs over one row per snapshot (not per item), so a playlist's
    partition holds only its snapshot dates.
    """
    w = Window.partitionBy("playlist_id").orderBy("snapshot_date")
    return snaps.select("playlist_id", "snapshot_date").withColumns(
        {"previous_date": F.lag("snapshot_date").over(w), "snap_idx": F.row_number().over(w)}
    )


def new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks present in a snapshot and absent from the playlist's previous snapshot."""
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete)
    snaps = _previous_snapshots(complete).where(F.col("previous_date").isNotNull())
    cur = tp.join(snaps.drop("snap_idx"), ["playlist_id", "snapshot_date"])
    prev = tp.select("playlist_id", F.col("snapshot_date").alias("previous_date"), "track_id")
    out = cur.join(prev, ["playlist_id", "previous_date", "track_id"], "left_anti")
    return out.select("playlist_id", "snapshot_date", "track_id", "previous_date", "position")


def dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks present in the previous snapshot of a playlist and absent now."""
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete)
    snaps = _previous_snapshots(complete).where(F.col("previous_date").isNotNull())
    prev = tp.select(
        "playlist_id", F.col("snapshot_date").alias("previous_date"), "track_id", F.col("position").alias("last_position")
    )
    carried = prev.join(snaps.drop("snap_idx"), ["playlist_id", "previous_date"])
    out = carried.join(tp.select("playlist_id", "snapshot_date", "track_id"), ["playlist_id", "snapshot_date", "track_id"], "left_anti")
    return out.select("playlist_id", "snapshot_date", "track_id", "previous_date", "last_position")


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each track moved since the playlist's previous snapshot (positive: climbed)."""
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete)
    snaps = _previous_snapshots(complete).where(F.col("previous_date").isNotNull())
    cur = tp.join(snaps.drop("snap_idx"), ["playlist_id", "snapshot_date"])
    prev = tp.select(
        "playlist_id", F.col("snapshot_date").alias("previous_date"), "track_id", F.col("position").alias("previous_position")
    )
    both = cur.join(prev, ["playlist_id", "previous_date", "track_id"])
    return both.select(
        "playlist_id",
        "snapshot_date",
        "track_id",
        "position",
        "previous_position",
        (F.col("previous_position") - F.col("position")).cast("int").alias("move"),
    )


def peak_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's best position per playlist, when first reached, and how often it charted."""
    pos = positions(spark, data_dir).where(F.col("track_id").isNotNull())
    return pos.groupBy("playlist_id", "track_id").agg(
        F.min("position").alias("peak"),
        F.min_by("snapshot_date", F.struct("position", "snapshot_date")).alias("peak_date"),
        F.countDistinct("snapshot_date").alias("n_snapshots"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
    )


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's longest run of consecutive snapshots per playlist.

    Snapshots are numbered per playlist; within a (playlist, track) the run
    label ``snap_idx - row_number`` is constant along an unbroken run (gaps
    and islands).  Calendar gaps between snapshots do not break a run.
    """
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete).select("playlist_id", "snapshot_date", "track_id")
    idx = _previous_snapshots(complete).select("playlist_id", "snapshot_date", "snap_idx")
    listed = tp.join(idx, ["playlist_id", "snapshot_date"])
    w = Window.partitionBy("playlist_id", "track_id").orderBy("snap_idx")
    runs = listed.withColumn("run", F.col("snap_idx") - F.row_number().over(w))
    per_run = runs.groupBy("playlist_id", "track_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("snapshot_date").alias("streak_start"),
        F.max("snapshot_date").alias("streak_end"),
    )
    best = first_by(
        per_run,
        ["playlist_id", "track_id"],
        [desc(F.col("length")), asc(F.col("streak_start"))],
        ["length", "streak_start", "streak_end"],
    )
    counts = per_run.groupBy("playlist_id", "track_id").agg(F.count(F.lit(1)).cast("int").alias("n_streaks"))
    return best.join(counts, ["playlist_id", "track_id"]).select(
        "playlist_id", "track_id", F.col("length").alias("longest_streak"), "streak_start", "streak_end", "n_streaks"
    )


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared tracks and Jaccard similarity of playlists charted on the same day.

    Pairs come from joining on (day, track), so only playlists that share a
    track are ever paired; the join is followed by a partial aggregate.
    """
    sets = _track_positions(_complete_snapshots(spark, data_dir)).select("snapshot_date", "playlist_id", "track_id")
    sizes = sets.groupBy("snapshot_date", "playlist_id").agg(F.count(F.lit(1)).alias("n"))
    a = sets.select("snapshot_date", "track_id", F.col("playlist_id").alias("playlist_a"))
    b = sets.select("snapshot_date", "track_id", F.col("playlist_id").alias("playlist_b"))
    common = (
        a.join(b, ["snapshot_date", "track_id"])
        .where(F.col("playlist_a") < F.col("playlist_b"))
        .groupBy("snapshot_date", "playlist_a", "playlist_b")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    sa = sizes.select("snapshot_date", F.col("playlist_id").alias("playlist_a"), F.col("n").alias("na"))
    sb = sizes.select("snapshot_date", F.col("playlist_id").alias("playlist_b"), F.col("n").alias("nb"))
    out = common.join(sa, ["snapshot_date", "playlist_a"]).join(sb, ["snapshot_date", "playlist_b"])
    n_union = F.col("na") + F.col("nb") - F.col("n_common")
    return out.select(
        "snapshot_date",
        "playlist_a",
        "playlist_b",
        F.col("n_common").cast("int").alias("n_common"),
        n_union.cast("int").alias("n_union"),
        (F.col("n_common") / n_union).alias("jaccard"),
    )


def explicit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of explicit tracks among the non-null tracks of each complete snapshot."""
    snaps = cap.snapshots(_captures(spark, data_dir)).where("complete")
    items = cap.snapshot_items(snaps)
    agg = items.groupBy("playlist_id", "snapshot_date").agg(
        F.count(F.when(~F.col("null_track"), 1)).cast("int").alias("n_tracks"),
        F.count(F.when(F.col("explicit"), 1)).cast("int").alias("n_explicit"),
    )
    share = F.when(F.col("n_tracks") > 0, F.col("n_explicit") / F.col("n_tracks"))
    return agg.select("playlist_id", "snapshot_date", "n_tracks", "n_explicit", share.alias("share"))


def near_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of complete snapshots (any playlists, any days) with nearly equal track sets."""
    tp = _track_positions(_complete_snapshots(spark, data_dir))
    sets = tp.groupBy("playlist_id", "snapshot_date").agg(F.array_sort(F.collect_set("track_id")).alias("members"))
    sets = sets.where(F.size("members") >= 5)
    pairs = near_duplicate_sets(sets, ["playlist_id", "snapshot_date"], "members", min_similarity=0.7)
    return pairs.select(
        F.col("a_playlist_id").alias("playlist_a"),
        F.col("a_snapshot_date").alias("date_a"),
        F.col("b_playlist_id").alias("playlist_b"),
        F.col("b_snapshot_date").alias("date_b"),
        F.col("similarity").alias("est_jaccard"),
    )


def page_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the snapshot file for each playlist and capture day.

    Rows: playlist_id, snapshot_date, file_name, position, element; one per
    item of the kept pages (complete or not).
    """
    from chartline.functions.names import snapshot_file_name

    snaps = cap.snapshots(_captures(spark, data_dir), keep="element")
    items = cap.snapshot_items(snaps)
    return items.select(
        "playlist_id",
        "snapshot_date",
        snapshot_file_name(F.col("market"), F.col("snapshot_date")).alias("file_name"),
        "position",
        "element",
    )


def turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each playlist chart changed since its previous complete snapshot.

    One row per complete snapshot that has a previous one: distinct tracks
    now and before, tracks that entered and left, and turnover = entered /
    tracks now (NULL when the snapshot lists no track ids).
    """
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete).select("playlist_id", "snapshot_date", "track_id")
    snaps = _previous_snapshots(complete).where(F.col("previous_date").isNotNull()).drop("snap_idx")
    now = tp.join(snaps, ["playlist_id", "snapshot_date"])
    before = tp.select("playlist_id", F.col("snapshot_date").alias("previous_date"), "track_id")
    before = before.join(snaps, ["playlist_id", "previous_date"])
    both = now.withColumn("in_now", F.lit(1)).join(
        before.withColumn("in_before", F.lit(1)), ["playlist_id", "snapshot_date", "previous_date", "track_id"], "full_outer"
    )
    counts = both.groupBy("playlist_id", "snapshot_date", "previous_date").agg(
        F.count("in_now").cast("int").alias("n_tracks"),
        F.count("in_before").cast("int").alias("n_previous"),
        F.count(F.when(F.col("in_before").isNull(), 1)).cast("int").alias("n_entered"),
        F.count(F.when(F.col("in_now").isNull(), 1)).cast("int").alias("n_left"),
    )
    out = snaps.join(counts, ["playlist_id", "snapshot_date", "previous_date"], "left")
    n_tracks = F.coalesce(F.col("n_tracks"), F.lit(0))
    return out.select(
        "playlist_id",
        "snapshot_date",
        "previous_date",
        n_tracks.alias("n_tracks"),
        F.coalesce(F.col("n_previous"), F.lit(0)).alias("n_previous"),
        F.coalesce(F.col("n_entered"), F.lit(0)).alias("n_entered"),
        F.coalesce(F.col("n_left"), F.lit(0)).alias("n_left"),
        F.when(n_tracks > 0, F.coalesce(F.col("n_entered"), F.lit(0)) / n_tracks).alias("turnover"),
    )


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's position on each playlist over time, with the gaps in its run marked.

    One row per (playlist, track) and per complete snapshot of that playlist
    from the track's first to its last appearance: position is NULL where the
    track was absent.  The span per track is bounded by the playlist's number
    of snapshots.
    """
    complete = _complete_snapshots(spark, data_dir)
    tp = _track_positions(complete)
    idx = _previous_snapshots(complete).select("playlist_id", "snapshot_date", "snap_idx")
    listed = tp.join(idx, ["playlist_id", "snapshot_date"])
    spans = listed.groupBy("playlist_id", "track_id").agg(
        F.min("snap_idx").alias("first_idx"), F.max("snap_idx").alias("last_idx")
    )
    grid = spans.select(
        "playlist_id", "track_id", F.explode(F.sequence("first_idx", "last_idx")).alias("snap_idx")
    ).join(idx, ["playlist_id", "snap_idx"])
    out = grid.join(listed.select("playlist_id", "track_id", "snap_idx", "position"), ["playlist_id", "track_id", "snap_idx"], "left")
    return out.select(
        "playlist_id", "track_id", "snapshot_date", "position", F.col("position").isNull().alias("gap")
    )
