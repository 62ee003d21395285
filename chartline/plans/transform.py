"""The chart transform: raw track documents to typed weekly chart rows.

Each raw document is ``{"track": {...}}``.  The transform reads seven fields
of the track object directly by path (no flatten-then-pivot round trip and
no join), keeps tracks with at least one artist, and groups on the six
identifying columns so repeated loads of an unchanged track collapse while a
changed popularity yields a new row.  Artist names are aggregated as the
distinct names in code-point order joined by ``", "``.

Plan shape: scan -> project (parse + path reads) -> partial aggregate ->
one exchange on the six keys -> final aggregate.  No Python worker is involved.
"""

import datetime as _dt
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import audit, dates, durations
from chartline.functions import json as js
from chartline.operators.listagg import collect_name_sets, join_distinct_sorted
from chartline.schemas import CHART_COLUMNS, CHART_KEY, CHART_SCHEMA
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources.tables import TableStore, run_id_for, run_id_of


def track_fields(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed fields of each raw document, one row per raw row.

    Columns: row_id, load_date, track_id, song_title, popularity,
    duration_ms (double), song_duration_mins, track_number, release_text,
    release_date, artist_names (array, NULL when artists is missing or no
    array).  With ``strict`` a document that is not valid JSON fails the job.

    The document is parsed once into its own column and each field is read
    once; the optimizer keeps these projections apart rather than repeating
    the parse in every expression that uses it.
    """
    docs = raw.select("row_id", "load_date", js.parse_document(F.col("track"), strict=strict).alias("doc"))
    doc = F.col("doc")
    names = F.transform(js.as_array(doc, "$.track.artists"), lambda a: js.get_string(a, "$.name"))
    fields = docs.select(
        "row_id",
        "load_date",
        js.get_string(doc, "$.track.id").alias("track_id"),
        js.get_string(doc, "$.track.name").alias("song_title"),
        js.get_rounded_long(doc, "$.track.popularity").alias("popularity"),
        js.get(doc, "$.track.duration_ms", "double").alias("duration_ms"),
        js.get_rounded_long(doc, "$.track.track_number").alias("track_number"),
        js.get_string(doc, "$.track.album.release_date").alias("release_text"),
        names.alias("artist_names"),
    )
    return fields.select(
        "row_id",
        "load_date",
        "track_id",
        "song_title",
        "popularity",
        "duration_ms",
        durations.chart_duration_text(F.col("duration_ms")).alias("song_duration_mins"),
        "track_number",
        "release_text",
        dates.release_date(F.col("release_text")).alias("release_date"),
        "artist_names",
    )


def _grouped_tracks(raw: DataFrame, by: list, strict: bool = True) -> DataFrame:
    """Tracks with artists grouped by the columns ``by``, with the artist names of each group as ``name_sets``."""
    fields = track_fields(raw, strict=strict).withColumn(
        "has_artists", F.coalesce(F.size("artist_names") > 0, F.lit(False))
    )
    # Tracks without artists are dropped after grouping rather than filtered
    # first: a filter would be pushed below the projection and parse every
    # document a second time.  A group survives when any of its rows has
    # artists, and only those rows contribute names.
    grouped = fields.groupBy(*by).agg(
        collect_name_sets(F.when(F.col("has_artists"), F.col("artist_names"))).alias("name_sets"),
        F.max("has_artists").alias("has_artists"),
    )
    return grouped.where("has_artists").drop("has_artists")


def chart_rows(raw: DataFrame, load_time: _dt.datetime, strict: bool = True) -> DataFrame:
    """Typed chart rows of a set of raw documents.

    Drops documents whose track is null or no object and those whose artist
    list is missing, null or empty.  One row per distinct combination of the
    six key columns (NULLs equal); ``load_timestamp`` is ``load_time``.
    """
    return _grouped_tracks(raw, CHART_KEY, strict).select(
        "song_title",
        join_distinct_sorted(F.col("name_sets")).alias("artists"),
        "track_id",
        "popularity",
        "song_duration_mins",
        "track_number",
        "release_date",
        audit.timestamp_literal(load_time).alias("load_timestamp"),
    )


def append_to_current(store: TableStore, rows: DataFrame) -> None:
    """Append one transform run to the current table, in its own run partition."""
    store.create("chart_current")
    store.append("chart_current", rows.withColumn("run_id", run_id_of(F.col("load_timestamp"))))


def read_run(store: TableStore, load_time: _dt.datetime) -> DataFrame:
    """The rows of one transform run, read back from the current table (partition pruned)."""
    run = run_id_for(load_time)
    return store.read("chart_current").filter(F.col("run_id") == run).select(*CHART_COLUMNS)


def transform_raw_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every raw document into chart rows and append them to the current table.

    Returns the rows of this run as read back from the current table.
    """
    raw = read_table(spark, data_dir, "raw_tracks")
    load_time = audit.run_timestamp()
    store = TableStore(spark, new_workdir(spark, "transform"))
    append_to_current(store, chart_rows(raw, load_time))
    return read_run(store, load_time)


BACKFILL_SCHEMA = T.StructType(
    [f for f in CHART_SCHEMA.fields if f.name in CHART_KEY]
    + [
        T.StructField("name_sets", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("load_date", T.TimestampNTZType()),
        T.StructField("is_row", T.BooleanType()),
        T.StructField("load_week", T.DateType()),
    ]
)
BACKFILL_LAYOUT = {"chart_backfill": (BACKFILL_SCHEMA, ["load_week"])}
BACKFILL_COLUMNS = CHART_KEY[:1] + ["artists"] + CHART_KEY[1:] + ["range_start"]


def _in_range(rows: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    ts = F.col("load_date")
    return rows.filter((ts >= audit.timestamp_literal(start)) & (ts < audit.timestamp_literal(end)))


def backfill_range(store: TableStore, raw: DataFrame, start: _dt.datetime, end: _dt.datetime) -> None:
    """Recompute chart rows for raw rows loaded in [start, end) and replace the output of exactly those loads.

    The ``chart_backfill`` table has a partition for each week from Monday,
    however many loads it had, and its rows keep the time of their load.
    Ranges may overlap, shrink, lose their raw rows or end within a week, whose
    other loads stay.  A marker row stands in every partition written, so that
    a week without output replaces its earlier one too.
    """
    week = F.trunc("load_date", "week").alias("load_week")
    first, last = (moment.date() - _dt.timedelta(days=moment.weekday()) for moment in (start, end))
    stored = store.read("chart_backfill").where(F.col("load_week").between(first, last))
    at_edges = stored.where(F.col("load_week").isin(first, last) & F.col("is_row"))
    before, after = (F.col("load_date") < audit.timestamp_literal(start)), (F.col("load_date") >= audit.timestamp_literal(end))
    kept = cut_lineage(at_edges.where(before | after))
    weeks = stored.select("load_week").union(_in_range(raw, start, end).select(week)).distinct()
    markers = cut_lineage(weeks).withColumn("is_row", F.lit(False))

    rows = _grouped_tracks(_in_range(raw, start, end), ["load_date", *CHART_KEY])
    new = rows.select("*", F.lit(True).alias("is_row"), week)
    store.replace_partitions("chart_backfill", new.unionByName(kept).unionByName(markers, allowMissingColumns=True))


def backfilled_rows(store: TableStore, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Chart rows of all loads in [start, end), grouped over the loads."""
    rows = _in_range(store.read("chart_backfill"), start, end).where("is_row")
    grouped = rows.groupBy(*CHART_KEY).agg(F.flatten(F.collect_set("name_sets")).alias("name_sets"))
    return grouped.select(
        "*",
        join_distinct_sorted(F.col("name_sets")).alias("artists"),
        audit.timestamp_literal(start).alias("range_start"),
    ).select(*BACKFILL_COLUMNS)


def backfill_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform over the whole span of loads and return that range's rows."""
    raw = read_table(spark, data_dir, "raw_tracks")
    bounds = raw.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).first()
    start = bounds["lo"] or _dt.datetime(1970, 1, 1)
    end = (bounds["hi"] or start) + _dt.timedelta(microseconds=1)
    store = TableStore(spark, new_workdir(spark, "backfill"), BACKFILL_LAYOUT)
    store.create("chart_backfill")
    backfill_range(store, raw, start, end)
    return backfilled_rows(store, start, end)


def chart_rows_sql(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The chart transform written in Spark SQL, for teams that keep their logic in SQL.

    ``raw`` is exposed to the statement as the temporary view ``raw_tracks``.
    The result equals :func:`chart_rows` without its run-time column.
    """
    raw.createOrReplaceTempView("raw_tracks")
    text = (pathlib.Path(__file__).with_name("chart_rows_spark.sql")).read_text(encoding="utf-8")
    return spark.sql(text)
