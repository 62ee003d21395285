"""Artist co-credit graph: communities and influence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions import json as js
from chartline.functions.names import normalize_title
from chartline.operators.graph import connected_components, pagerank
from chartline.plans.raw_reports import artist_credits, documents
from chartline.session import cut_lineage, read_table


def _credit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (track id, artist id) credits, parsed once and materialised for reuse."""
    credits = artist_credits(spark, data_dir).where(F.col("artist_id").isNotNull())
    return cut_lineage(credits.select("track_id", "artist_id").distinct())


def cocredit_graph(spark: SparkSession, data_dir: str, pairs: DataFrame = None):
    """Vertices (every credited artist id) and co-credit edges.

    Each track with k artists contributes k - 1 edges from its smallest artist
    id to the others, which connects exactly the same artists as all pairs
    would, with linear rather than quadratic edges per track.
    """
    pairs = pairs if pairs is not None else _credit_pairs(spark, data_dir)
    vertices = pairs.select(F.col("artist_id").alias("id")).distinct()
    sets = (
        pairs.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
    )
    star = sets.select(F.col("artist_ids")[0].alias("a"), F.explode(F.slice("artist_ids", 2, 1 << 30)).alias("b"))
    return vertices, star


def full_cocredit_edges(pairs: DataFrame) -> DataFrame:
    """Every unordered pair of artists credited on a common track."""
    sets = (
        pairs.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"))
    )
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "artist_ids",
                    lambda a: F.transform(
                        F.filter("artist_ids", lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.select("p.a", "p.b").distinct()


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of co-credited artists."""
    vertices, star = cocredit_graph(spark, data_dir)
    comps = connected_components(vertices, star)
    return comps.select(F.col("id").alias("artist_id"), "component", "component_size")


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists over the co-credit graph (each edge once in each direction)."""
    pairs = _credit_pairs(spark, data_dir)
    vertices, _ = cocredit_graph(spark, data_dir, pairs)
    ranks = pagerank(vertices, full_cocredit_edges(pairs))
    return ranks.select(F.col("id").alias("artist_id"), "rank", "degree")


def song_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One song id for all track ids of a song, across relinked and re-released copies.

    Track ids belong together when they share a recording code, or a
    normalised title and an artist, also through other track ids.  The song id
    is the smallest of them.
    """
    t = F.col("t")
    artists = F.transform(js.as_array(t, "$.artists"), lambda a: js.get_string(a, "$.id"))
    tracks = documents(read_table(spark, data_dir, "raw_tracks")).select(
        js.get_string(t, "$.id").alias("id"),
        js.get_string(t, "$.external_ids.isrc").alias("isrc"),
        js.get_string(t, "$.name").alias("name"),
        artists.alias("artists"),
    )
    tracks = cut_lineage(tracks.where(F.col("id").isNotNull()).distinct())
    titles = tracks.select("name").distinct().withColumn("title", normalize_title(F.col("name"))).where("title != ''")
    by_code = tracks.where(F.col("isrc").isNotNull()).select("id", F.struct(F.lit("").alias("artist"), F.col("isrc").alias("text")).alias("shared"))
    by_title = (
        tracks.join(titles, "name")
        .select("id", "title", F.explode("artists").alias("artist"))
        .where(F.col("artist").isNotNull())
        .select("id", F.struct(F.concat(F.lit("by "), "artist").alias("artist"), F.col("title").alias("text")).alias("shared"))
    )
    keys = cut_lineage(by_code.unionByName(by_title).distinct())
    first = keys.groupBy("shared").agg(F.min("id").alias("a"))
    links = keys.join(first, "shared").select("a", F.col("id").alias("b"))
    songs = connected_components(tracks.select("id"), links)
    return songs.select(
        F.col("id").alias("track_id"), F.col("component").alias("song_id"), F.col("component_size").alias("n_track_ids")
    )
