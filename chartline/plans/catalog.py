"""Keyed track catalog (upsert) and slowly changing track versions (type 2)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.operators.latest import asc, desc, desc_time, first_by
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources.tables import TableStore

VALUE_COLUMNS = ["song_title", "artists", "popularity", "song_duration_mins", "track_number", "release_date"]
VERSION_ATTRIBUTES = ["song_title", "artists", "song_duration_mins", "track_number", "release_date"]

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("song_title", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("popularity", T.LongType()),
        T.StructField("song_duration_mins", T.StringType()),
        T.StructField("track_number", T.LongType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]


def latest_rows(chart: DataFrame) -> DataFrame:
    """Each track's latest row: greatest load time, then largest popularity, then smallest title."""
    rows = chart.where(F.col("track_id").isNotNull())
    return first_by(
        rows,
        ["track_id"],
        [desc_time(F.col("load_timestamp")), desc(F.col("popularity")), asc(F.col("song_title"))],
        VALUE_COLUMNS + ["load_timestamp"],
    )


def catalog_entries(chart: DataFrame) -> DataFrame:
    """Catalog rows (latest values, first and last seen) of a set of chart rows."""
    latest = latest_rows(chart).withColumnRenamed("load_timestamp", "last_seen")
    first = chart.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min("load_timestamp").alias("first_seen")
    )
    return latest.join(first, "track_id").select(*CATALOG_COLUMNS)


def _differs(a: str, b: str) -> Column:
    return F.greatest(*[~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in VALUE_COLUMNS])


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge update entries into a catalog keyed by track id, with the action taken.

    ``inserted``: only in the updates; ``updated``: in both with any value
    changed (NULLs equal); ``unchanged``: in both, nothing changed;
    ``kept``: only in the catalog.  Update values win; ``first_seen`` is the
    earliest of both.
    """
    old = catalog.select(F.col("track_id"), F.struct(*CATALOG_COLUMNS[1:]).alias("o"))
    new = updates.select(F.col("track_id"), F.struct(*CATALOG_COLUMNS[1:]).alias("n"))
    both = old.join(new, "track_id", "full_outer")
    chosen = F.when(F.col("n").isNotNull(), F.col("n")).otherwise(F.col("o"))
    action = (
        F.when(F.col("o").isNull(), "inserted")
        .when(F.col("n").isNull(), "kept")
        .when(_differs("o", "n"), "updated")
        .otherwise("unchanged")
    )
    first_seen = F.least(F.col("o.first_seen"), F.col("n.first_seen"))
    return both.select(
        "track_id",
        *[chosen[c].alias(c) for c in VALUE_COLUMNS],
        first_seen.alias("first_seen"),
        chosen["last_seen"].alias("last_seen"),
        action.alias("action"),
    )


def upsert_catalog(store: TableStore, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the store's published ``track_catalog`` and return the actions."""
    merged = cut_lineage(merge_catalog(store.published("track_catalog"), updates))
    store.publish("track_catalog", merged.select(*CATALOG_COLUMNS))
    return merged


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from history and merge this week's rows; returns the action for each track."""
    store = TableStore(spark, new_workdir(spark, "catalog"), {"track_catalog": (CATALOG_SCHEMA, [])})
    store.publish("track_catalog", catalog_entries(read_table(spark, data_dir, "chart_history")))
    return upsert_catalog(store, catalog_entries(read_table(spark, data_dir, "chart_current")))


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("song_title", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("song_duration_mins", T.StringType()),
        T.StructField("track_number", T.LongType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
VERSION_COLUMNS = [f.name for f in VERSION_SCHEMA.fields]


def versions(chart: DataFrame, first_version: Column = None) -> DataFrame:
    """Type-2 versions of each track's descriptive attributes.

    Rows are ordered per track by load time, then title and artists (NULLs
    last); a new
    version starts at the first row and wherever the attributes differ from
    the preceding row's (NULLs equal).  Popularity is not an attribute, so
    rows are first reduced to distinct (track, load time, attributes), which
    bounds each track's window by its number of loads.
    """
    rows = (
        chart.where(F.col("track_id").isNotNull())
        .select("track_id", "load_timestamp", *VERSION_ATTRIBUTES)
        .distinct()
    )
    order = [F.col("load_timestamp").asc_nulls_last(), F.col("song_title").asc_nulls_last(), F.col("artists").asc_nulls_last()]
    w = Window.partitionBy("track_id").orderBy(*order)
    attrs = F.struct(*VERSION_ATTRIBUTES)
    prev = F.lag(attrs).over(w)
    starts = rows.withColumn("is_start", (F.row_number().over(w) == 1) | ~attrs.eqNullSafe(prev))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = starts.withColumn("version", F.sum(F.col("is_start").cast("int")).over(running))
    firsts = numbered.where("is_start")
    wv = Window.partitionBy("track_id").orderBy("version")
    out = firsts.withColumn("valid_to", F.lead("load_timestamp").over(wv))
    offset = F.lit(0) if first_version is None else first_version
    return out.select(
        "track_id",
        (F.col("version") + offset).cast("int").alias("version"),
        *VERSION_ATTRIBUTES,
        F.col("load_timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_versions(dimension: DataFrame, new_rows: DataFrame, source: DataFrame = None) -> DataFrame:
    """Merge new chart rows into a version dimension, closing superseded versions.

    Closed versions are kept as they are.  For each track with new rows its
    open version is re-seeded as a row at its ``valid_from`` and versioned
    again together with the new rows, numbering on from the open version.
    This is exact when a track's new rows are newer than its latest known
    row.  Tracks with new rows as old or older are rebuilt from ``source`` (the
    chart rows the dimension was built from) plus the new rows; without a
    source they are merged like the others.
    """
    fresh = new_rows.where(F.col("track_id").isNotNull()).select("track_id", "load_timestamp", *VERSION_ATTRIBUTES)
    open_ = dimension.where(F.col("is_current"))
    rebuild = None
    if source is not None:
        known = source.groupBy("track_id").agg(F.max("load_timestamp").alias("latest"))
        rebuild = (
            fresh.join(known, "track_id").where(F.col("load_timestamp") <= F.col("latest")).select("track_id").distinct()
        )
        dimension = dimension.join(rebuild, "track_id", "left_anti")
        open_ = dimension.where(F.col("is_current"))
        fresh_inc = fresh.join(rebuild, "track_id", "left_anti")
    else:
        fresh_inc = fresh
    closed = dimension.where(~F.col("is_current"))
    seeds = open_.select(
        "track_id", F.col("valid_from").alias("load_timestamp"), *VERSION_ATTRIBUTES, F.col("version").alias("base")
    )
    bases = seeds.select("track_id", "base")
    combined = seeds.drop("base").unionByName(fresh_inc)
    redone = versions(combined).join(bases, "track_id", "left")
    redone = redone.withColumn("version", (F.col("version") + F.coalesce(F.col("base") - 1, F.lit(0))).cast("int"))
    merged = closed.select(*VERSION_COLUMNS).unionByName(redone.select(*VERSION_COLUMNS))
    if rebuild is not None:
        old_rows = source.where(F.col("track_id").isNotNull()).select("track_id", "load_timestamp", *VERSION_ATTRIBUTES)
        rows = old_rows.unionByName(fresh).join(rebuild, "track_id", "left_semi")
        merged = merged.unionByName(versions(rows).select(*VERSION_COLUMNS))
    return merged


def track_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version dimension built from history, then merged with the current week's rows."""
    history = read_table(spark, data_dir, "chart_history")
    current = read_table(spark, data_dir, "chart_current")
    store = TableStore(spark, new_workdir(spark, "versions"), {"track_versions": (VERSION_SCHEMA, [])})
    store.publish("track_versions", versions(history))
    store.publish("track_versions", merge_versions(store.published("track_versions"), current, source=history))
    return store.published("track_versions")
