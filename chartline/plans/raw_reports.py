"""Reports over the raw table of track documents.

Every job reads ``raw_tracks`` (track JSON text, row_id, load_date), parses
each document once into a variant and reads fields by path.  Documents that
are not valid JSON are treated as having no track here; the transform and the
validation job decide what to do with them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartline.functions import dates, durations
from chartline.functions import json as js
from chartline.functions.names import normalize_title
from chartline.operators.fingerprint import FINGERPRINT_COLUMNS, bag_fingerprint_aggs
from chartline.operators.flatten import flatten_array, flatten_object
from chartline.operators.listagg import collect_name_sets, join_distinct_sorted
from chartline.operators.pivot import extract_keys
from chartline.schemas import TRACK_KEYS
from chartline.session import cut_lineage, new_workdir, read_table


def documents(raw: DataFrame) -> DataFrame:
    """Raw rows with ``doc`` (the parsed document, NULL when unparseable) and ``t`` (its track)."""
    docs = js.with_parsed(raw.select("row_id", "load_date", "track"), F.col("track"), strict=False)
    return docs.withColumn("t", js.track_of(F.col("doc")))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(read_table(spark, data_dir, "raw_tracks"))


def typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scalar fields of every raw row whose track is an object."""
    d = _tracks(spark, data_dir).where(js.is_object(F.col("t")))
    release_text = js.get_string(F.col("t"), "$.album.release_date")
    return d.select(
        "row_id",
        js.get_string(F.col("t"), "$.id").alias("track_id"),
        js.get_string(F.col("t"), "$.name").alias("song_title"),
        js.get_rounded_long(F.col("t"), "$.popularity").alias("popularity"),
        js.get_rounded_long(F.col("t"), "$.track_number").alias("track_number"),
        dates.release_date(release_text).alias("release_date"),
    )


def key_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level key of each track object, with its JSON text."""
    return flatten_object(_tracks(spark, data_dir), F.col("t"), ["row_id", "load_date"])


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each track's artist list (inner: empty lists drop)."""
    d = _tracks(spark, data_dir).select("row_id", "t", js.get_string(F.col("t"), "$.id").alias("track_id"))
    arr = js.get(F.col("t"), "$.artists")
    return flatten_array(d, arr, ["row_id", "track_id"]).select(
        "row_id",
        "track_id",
        F.col("pos").cast("int").alias("pos"),
        js.get_string(F.col("element"), "$.id").alias("artist_id"),
        js.get_string(F.col("element"), "$.name").alias("artist_name"),
    )


def pivot_fixed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per non-empty track object over the fixed nineteen track keys."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    non_empty = F.size(js.as_object(t)) > 0
    return d.where(non_empty).select("row_id", "load_date", *extract_keys(t, TRACK_KEYS))


def pivot_discovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty track object with all its top-level keys, whatever they are.

    ``keys`` maps each key found to its value as JSON text.  A map takes keys
    of any spelling and number, and needs no pass over the data to learn them.
    """
    return keys_as_map(_tracks(spark, data_dir))


def keys_as_map(tracks: DataFrame) -> DataFrame:
    """``row_id``, ``load_date`` and the map ``keys`` of each non-empty object ``t``."""
    found = js.as_object(F.col("t"))
    return tracks.where(F.size(found) > 0).select(
        "row_id", "load_date", F.transform_values(found, lambda _, value: js.json_text(value)).alias("keys")
    )


def artist_names_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track id's distinct artist names in code-point order, joined by ', '."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    names = F.transform(js.as_array(t, "$.artists"), lambda a: js.get_string(a, "$.name"))
    rows = d.select(js.get_string(t, "$.id").alias("track_id"), F.coalesce(names, F.array()).alias("names"))
    grouped = rows.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        collect_name_sets(F.col("names")).alias("name_sets")
    )
    artists = join_distinct_sorted(F.col("name_sets"))
    return grouped.select(
        "track_id",
        artists.alias("artists"),
        F.size(F.array_distinct(F.filter(F.flatten("name_sets"), lambda x: x.isNotNull()))).cast("int").alias("n_names"),
    )


def duration_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct duration in ms with the chart's formula text and the exact text."""
    d = _tracks(spark, data_dir)
    ms = js.get(F.col("t"), "$.duration_ms", "decimal(38,0)").cast("bigint")
    values = d.select(ms.alias("duration_ms")).where(F.col("duration_ms").isNotNull()).distinct()
    return values.select(
        "duration_ms",
        durations.chart_duration_text(F.col("duration_ms")).alias("reference_text"),
        durations.exact_duration_text(F.col("duration_ms")).alias("exact_text"),
    )


def release_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct release date text and precision, parsed, with its row count."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    grouped = d.groupBy(
        js.get_string(t, "$.album.release_date").alias("release_text"),
        js.get_string(t, "$.album.release_date_precision").alias("precision"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = dates.release_date(F.col("release_text"))
    return grouped.select(
        "release_text", "precision", parsed.alias("release_date"), parsed.isNotNull().alias("valid"), "n_rows"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys seen in track objects and keys of the fixed list, with where they occur."""
    d = _tracks(spark, data_dir)
    seen = (
        d.select("load_date", F.explode(F.map_keys(js.as_object(F.col("t")))).alias("key"))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )
    listed = d.sparkSession.createDataFrame([(k,) for k in TRACK_KEYS], "key string")
    listed = listed.withColumn("listed", F.lit(True))
    out = seen.join(listed, "key", "full_outer")
    return out.select(
        "key",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "first_load",
        "last_load",
    )


def first_and_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each track id first and last appeared in the raw loads, and how often."""
    d = _tracks(spark, data_dir)
    ids = d.select(js.get_string(F.col("t"), "$.id").alias("track_id"), "load_date").where(
        F.col("track_id").isNotNull()
    )
    return ids.groupBy("track_id").agg(
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("load_date").alias("n_loads"),
    )


def isrc_relinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISRC codes that appear under more than one track id."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    pairs = d.select(
        js.get_string(t, "$.external_ids.isrc").alias("isrc"), js.get_string(t, "$.id").alias("track_id")
    ).where(F.col("isrc").isNotNull() & F.col("track_id").isNotNull())
    grouped = pairs.groupBy("isrc").agg(F.array_sort(F.collect_set("track_id")).alias("track_ids"))
    return grouped.where(F.size("track_ids") >= 2).select(
        "isrc", F.size("track_ids").cast("int").alias("n_track_ids"), "track_ids"
    )


def normalized_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles equal after NFKC, lower-casing and white-space folding but used by several ids.

    The distinct (title, id) pairs are formed first, so the Python normaliser
    sees each title once per id rather than once per raw row.
    """
    d = _tracks(spark, data_dir)
    t = F.col("t")
    pairs = (
        d.select(js.get_string(t, "$.name").alias("name"), js.get_string(t, "$.id").alias("track_id"))
        .where(F.col("name").isNotNull() & F.col("track_id").isNotNull())
        .distinct()
    )
    normed = pairs.withColumn("norm_title", normalize_title(F.col("name")))
    grouped = normed.groupBy("norm_title").agg(
        F.array_sort(F.collect_set("track_id")).alias("track_ids"),
        F.countDistinct("name").cast("int").alias("n_variants"),
    )
    return grouped.where(F.size("track_ids") >= 2).select(
        "norm_title", F.size("track_ids").cast("int").alias("n_track_ids"), "track_ids", "n_variants"
    )


def load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null tracks, local files and distinct track ids of each raw load."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    is_local = F.coalesce(js.get(t, "$.is_local", "boolean"), F.lit(False))
    null_track = t.isNull() | F.is_variant_null(F.coalesce(t, F.parse_json(F.lit("null"))))
    return d.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(null_track, 1)).alias("n_null_tracks"),
        F.count(F.when(is_local, 1)).alias("n_local"),
        F.countDistinct(js.get_string(t, "$.id")).alias("n_tracks"),
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loads whose bag of track texts equals that of an earlier load.

    Each load is reduced to an order-independent fingerprint of its bag of
    texts (row count, total length and two 64-bit hash sums), so loads are
    compared without shuffling their documents against each other.
    """
    raw = read_table(spark, data_dir, "raw_tracks")
    loads = raw.groupBy("load_date").agg(*bag_fingerprint_aggs(F.col("track")))
    firsts = loads.groupBy(*FINGERPRINT_COLUMNS).agg(F.min("load_date").alias("original_load"))
    out = loads.join(firsts, FINGERPRINT_COLUMNS).where(F.col("load_date") > F.col("original_load"))
    return out.select("load_date", "original_load", F.col("fp_rows").alias("n_rows"))


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of artist ids credited together, the distinct tracks they share.

    Credits are first reduced to one artist set per track id; pairs are then
    generated inside each (small) credit list, never by a self-join.
    """
    credits = track_artist_sets(spark, data_dir)
    pairs = credits.select(
        "track_id",
        F.explode(
            F.flatten(
                F.transform(
                    "artist_ids",
                    lambda a: F.transform(
                        F.filter("artist_ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.a").alias("artist_a"), F.col("p.b").alias("artist_b")).agg(
        F.countDistinct("track_id").alias("n_tracks")
    )


def track_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null artist ids credited on each track id, over all its raw rows."""
    d = _tracks(spark, data_dir)
    t = F.col("t")
    ids = F.filter(
        F.transform(js.as_array(t, "$.artists"), lambda a: js.get_string(a, "$.id")), lambda x: x.isNotNull()
    )
    rows = d.select(js.get_string(t, "$.id").alias("track_id"), ids.alias("ids")).where(
        F.col("track_id").isNotNull() & (F.size("ids") > 0)
    )
    grouped = rows.groupBy("track_id").agg(F.collect_set("ids").alias("id_sets"))
    return grouped.select("track_id", F.array_sort(F.array_distinct(F.flatten("id_sets"))).alias("artist_ids"))


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist names used by at least two distinct artist ids."""
    credits = artist_credits(spark, data_dir).where(
        F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()
    )
    grouped = credits.groupBy(F.col("artist_name")).agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
    return grouped.where(F.size("artist_ids") >= 2).select(
        "artist_name", F.size("artist_ids").cast("int").alias("n_ids"), "artist_ids"
    )


def loads_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct loads per chart week of the load time."""
    raw = read_table(spark, data_dir, "raw_tracks")
    return raw.groupBy(dates.week_ending(F.col("load_date")).alias("week_ending")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("load_date").alias("n_loads")
    )


def distinct_tracks_weekly_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct track ids loaded per chart week, from mergeable theta sketches.

    A theta sketch with 16384 nominal entries is exact below that many
    distinct ids and has about 0.8% relative standard error above it.
    """
    d = _tracks(spark, data_dir)
    ids = d.select(
        dates.week_ending(F.col("load_date")).alias("week_ending"), js.get_string(F.col("t"), "$.id").alias("id")
    ).where(F.col("id").isNotNull())
    sk = ids.groupBy("week_ending").agg(F.theta_sketch_agg("id", 14).alias("sketch"))
    return sk.select("week_ending", F.round(F.theta_sketch_estimate("sketch")).cast("bigint").alias("est_tracks"))


def popularity_quantiles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile popularity per chart week.

    Only JSON numbers count; a popularity given as text is not a value.

    ``percentile_approx`` with accuracy 10000 bounds the rank error by 0.01%
    of each week's values and returns values that occur in the data.
    """
    d = _tracks(spark, data_dir)
    raw_pop = js.get(F.col("t"), "$.popularity")
    numeric = F.schema_of_variant(raw_pop).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    pop = F.when(numeric, js.get_rounded_long(F.col("t"), "$.popularity"))
    rows = d.select(dates.week_ending(F.col("load_date")).alias("week_ending"), pop.alias("p")).where(
        F.col("p").isNotNull()
    )
    agg = rows.groupBy("week_ending").agg(
        F.percentile_approx("p", [0.5, 0.9, 0.99], 10000).alias("q"), F.count(F.lit(1)).alias("n_values")
    )
    return agg.select(
        "week_ending",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "n_values",
    )


def top_credited_artists(spark: SparkSession, data_dir: str, share: float = 0.0075) -> DataFrame:
    """Heavy-hitter artist ids: those credited on at least ``share`` of all credits.

    Counts come from one partial-then-final aggregation (so a hot artist is
    combined on every partition before the shuffle) and the total from a
    scalar subquery; the counts reported are exact, which satisfies any
    approximation bound.
    """
    credits = artist_credits(spark, data_dir).where(F.col("artist_id").isNotNull())
    counts = cut_lineage(credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("est_credits")))
    total = counts.select(F.sum("est_credits")).scalar()
    return counts.where(F.col("est_credits") >= total * F.lit(share))


def reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with the reason the transform would drop or null them, or ``ok``.

    First match wins: unparseable, null_track, no_artists, local, no_id,
    bad_release_date, bad_duration.
    """
    d = documents(raw)
    t = F.col("t")
    arts = js.as_array(t, "$.artists")
    release_text = js.get_string(t, "$.album.release_date")
    ms = js.get(t, "$.duration_ms", "double")
    reason = (
        F.when(F.col("doc").isNull(), "unparseable")
        .when(~js.is_object(t), "null_track")
        .when(F.coalesce(F.size(arts), F.lit(0)) <= 0, "no_artists")
        .when(F.coalesce(js.get(t, "$.is_local", "boolean"), F.lit(False)), "local")
        .when(js.get_string(t, "$.id").isNull(), "no_id")
        .when(release_text.isNotNull() & dates.release_date(release_text).isNull(), "bad_release_date")
        .when(durations.chart_duration_text(ms).isNull(), "bad_duration")
        .otherwise("ok")
    )
    return d.select("row_id", "load_date", "track", reason.alias("reason"))


def quarantine_records(raw: DataFrame, quarantine_uri: str) -> DataFrame:
    """Classify raw records and append the flagged ones to the quarantine table at ``quarantine_uri``.

    Returns (row_id, reason) for every record.  The classification is
    materialised once, so the quarantine write and the result agree.
    """
    flagged = cut_lineage(reasons(raw))
    flagged.where(F.col("reason") != "ok").write.mode("append").parquet(quarantine_uri)
    return flagged.select("row_id", "reason")


def record_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each raw record would be dropped or nulled by the transform, or ``ok``.

    Flagged records (with their text, load time and reason) are written to a
    fresh quarantine table under the shared checkpoint folder.
    """
    raw = read_table(spark, data_dir, "raw_tracks")
    return quarantine_records(raw, new_workdir(spark, "raw-quarantine"))


def artist_credit_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of the week's raw credits, per chart week of the load time.

    A credit is one non-null artist id in a raw row's artist list (repeats
    count).  Both counts are partial aggregates, so a hot artist or a hot week
    is reduced on every partition before the shuffle.
    """
    d = _tracks(spark, data_dir)
    artists = F.transform(js.as_array(F.col("t"), "$.artists"), lambda a: js.get_string(a, "$.id"))
    credits = d.select(dates.week_ending(F.col("load_date")).alias("week_ending"), F.explode(artists).alias("artist_id"))
    per_artist = (
        credits.where(F.col("artist_id").isNotNull()).groupBy("week_ending", "artist_id").agg(F.count(F.lit(1)).alias("n_credits"))
    )
    week_credits = F.sum("n_credits").over(Window.partitionBy("week_ending"))
    return per_artist.select("week_ending", "artist_id", "n_credits", (F.col("n_credits") / week_credits).alias("share"))
