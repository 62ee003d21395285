"""One current summary per album, kept up to date from new loads alone.

What is stored can be merged: counts, sums, and the sets of track ids and artist
names of an album.  A row without an album id stands for a load that the summary
covers.  These rows are published together with the summary, so that after a
failure a load is either in both or in neither.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import json as js
from chartline.functions.dates import week_ending
from chartline.session import new_workdir, read_table
from chartline.sources.tables import TableStore

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("album_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("tracks", T.ArrayType(T.StringType())),
        T.StructField("artists", T.ArrayType(T.StringType())),
        T.StructField("top_popularity", T.LongType()),
        T.StructField("popularity_sum", T.LongType()),
        T.StructField("popularity_rows", T.LongType()),
        T.StructField("last_load", T.TimestampNTZType()),
    ]
)
SCORE_LAYOUT = {"album_scores": (SCORE_SCHEMA, [])}


def partial_scores(raw: DataFrame) -> DataFrame:
    """Mergeable summary of raw rows: one row per album, and one without album id for each load."""
    parsed = js.with_parsed(raw, F.col("track"), "_raw", strict=False).select("load_date", js.track_of(F.col("_raw")).alias("doc"))
    rows = parsed.select(
        js.get_string(F.col("doc"), "$.album.id").alias("album_id"),
        js.get_string(F.col("doc"), "$.id").alias("track"),
        F.transform(js.as_array(F.col("doc"), "$.artists"), lambda a: js.get_string(a, "$.name")).alias("names"),
        js.get_rounded_long(F.col("doc"), "$.popularity").alias("popularity"),
        "load_date",
    )
    albums = rows.where("album_id is not null").groupBy("album_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set("track").alias("tracks"),
        F.array_compact(F.array_distinct(F.flatten(F.collect_set("names")))).alias("artists"),
        F.max("popularity").alias("top_popularity"),
        F.sum("popularity").alias("popularity_sum"),
        F.count("popularity").alias("popularity_rows"),
        F.max("load_date").alias("last_load"),
    )
    loads = raw.select(F.col("load_date").alias("last_load")).distinct()
    return albums.unionByName(loads, allowMissingColumns=True)


def merged_scores(parts: DataFrame) -> DataFrame:
    """Summaries of the same album put together."""
    albums = parts.where("album_id is not null").groupBy("album_id").agg(
        *(F.sum(c).alias(c) for c in ("n_rows", "popularity_sum", "popularity_rows")),
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("tracks", "artists")),
        *(F.max(c).alias(c) for c in ("top_popularity", "last_load")),
    )
    return albums.unionByName(parts.where("album_id is null"), allowMissingColumns=True)


def add_loads(store: TableStore, raw: DataFrame) -> None:
    """Bring the stored summary up to date with the loads in ``raw`` that it does not cover yet."""
    stored = store.published("album_scores")
    covered = stored.where("album_id is null").select(F.col("last_load").alias("load_date"))
    new = raw.join(covered, "load_date", "left_anti")
    if not new.isEmpty():
        store.publish("album_scores", merged_scores(stored.unionByName(partial_scores(new))))


def scoreboard(store: TableStore) -> DataFrame:
    return store.published("album_scores").where("album_id is not null").select(
        "album_id",
        "n_rows",
        F.size("tracks").cast("bigint").alias("n_tracks"),
        F.array_join(F.array_sort("artists"), ", ").alias("artists"),
        "top_popularity",
        F.try_divide(F.col("popularity_sum").cast("double"), "popularity_rows").alias("avg_popularity"),
        "last_load",
    )


def album_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary after all raw loads, added in the order of their chart weeks, about a quarter of a year at a time."""
    store = TableStore(spark, new_workdir(spark, "albums"), SCORE_LAYOUT)
    raw = read_table(spark, data_dir, "raw_tracks")
    weeks = sorted(r[0] for r in raw.select(week_ending(F.col("load_date"))).distinct().collect())
    for first in range(0, len(weeks), 13):
        part = weeks[first : first + 13]
        add_loads(store, raw.where(week_ending(F.col("load_date")).between(part[0], part[-1])))
    return scoreboard(store)
