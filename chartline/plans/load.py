"""Loading landed snapshot files into the raw table.

Every matching file is parsed as one JSON array and yields one raw row per
element: the element's JSON text, a fresh UUID ``row_id``, the run's
``load_date``, its ``source_path`` and 0-based ``pos``.  A load log remembers
which paths were loaded, so a rerun adds nothing.  Malformed files are
reported there and tried again by every later load, since an upload may still
be completed.

A load first plans: it logs its paths under its ``load_id``.  It then writes
its raw rows, and last the outcome for each path, both into partitions named
after the load.  A load that was cut short stays planned; the next one
finishes it under its own id, which replaces whatever it had written.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import audit
from chartline.functions import json as js
from chartline.functions.names import DEFAULT_SNAPSHOT_GLOB, matches_glob
from chartline.schemas import LOADED_RAW_SCHEMA
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources.stage import parse_array
from chartline.sources.tables import TABLE_LAYOUTS, TableStore

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("n_elements", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)

PLANNED = "planned"

LOAD_LAYOUTS = dict(TABLE_LAYOUTS, load_log=(LOAD_LOG_SCHEMA, ["load_id"]))


class MalformedFilesError(ValueError):
    """Raised when a load meets files that are not JSON arrays and may not skip them."""


def load_store(spark: SparkSession, root: str) -> TableStore:
    store = TableStore(spark, root, LOAD_LAYOUTS)
    store.create("raw_tracks")
    store.create("load_log")
    return store


def _log_rows(rows: DataFrame, load_time: _dt.datetime, load_id: str, n_elements, status) -> DataFrame:
    return rows.select(
        "path",
        audit.timestamp_literal(load_time).alias("loaded_at"),
        n_elements.cast("int").alias("n_elements"),
        status.alias("status"),
        F.lit(load_id).alias("load_id"),
    )


def _run_load(store: TableStore, files: DataFrame, load_id: str) -> None:
    """Write the raw rows of a planned load, then the outcome for each of its paths."""
    planned = cut_lineage(store.read("load_log").where(F.col("load_id") == load_id).select("path", "loaded_at"))
    load_time = planned.first()["loaded_at"]
    # Contents are read and parsed once; both writes use the cached result.
    parsed = (
        planned.select("path")
        .join(files, "path", "left")
        .select("path", parse_array(F.col("content")).alias("arr"))
        .persist()
    )
    try:
        elements = parsed.where(F.col("arr").isNotNull()).select(
            F.col("path").alias("source_path"), F.posexplode("arr").alias("pos", "v")
        )
        texts = elements.select(js.json_text(F.col("v")).alias("track"), "source_path", F.col("pos").cast("int").alias("pos"))
        rows = audit.with_audit_columns(texts, load_time).withColumn("load_id", F.lit(load_id))
        store.replace_partitions("raw_tracks", rows)
        status = F.when(F.col("arr").isNull(), "malformed").otherwise("loaded")
        store.replace_partitions("load_log", _log_rows(parsed, load_time, load_id, F.size("arr"), status))
    finally:
        parsed.unpersist()


def load_files(
    store: TableStore,
    files: DataFrame,
    glob: str = DEFAULT_SNAPSHOT_GLOB,
    on_error: str = "fail",
    load_time: _dt.datetime = None,
    load_id: str = None,
) -> str:
    """Append the elements of not-yet-loaded matching files to the raw table.

    ``files`` has ``path`` and ``content`` columns.  With ``on_error="fail"``
    a new matching file that is not a JSON array fails the load and nothing is
    written; with ``"skip"`` it adds no rows and is logged as malformed.
    A ``load_id`` that was used before is loaded again in its place.
    Returns the load id (the raw partition written).
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error must be 'fail' or 'skip'")
    matching = files.where(matches_glob(F.col("path"), glob)).select("path", "content")
    if load_id is None:
        cut_short = store.read("load_log").where(F.col("status") == PLANNED).select("load_id").distinct()
        for row in cut_short.collect():  # loads that stopped midway, at most a few
            _run_load(store, matching, row["load_id"])
    load_id = load_id or f"load-{uuid.uuid4().hex}"
    done = store.read("load_log").where((F.col("status") == "loaded") & (F.col("load_id") != load_id))
    # Only paths are compared with the log; contents are read for new files alone.
    new = cut_lineage(matching.select("path").join(done.select("path"), "path", "left_anti"))
    if on_error == "fail":
        contents = new.join(matching, "path")
        bad = contents.where(parse_array(F.col("content")).isNull()).select("path").limit(5).collect()
        if bad:
            raise MalformedFilesError("not JSON arrays: " + ", ".join(r["path"] for r in bad))
    if not new.isEmpty():
        plan = _log_rows(new, load_time or audit.run_timestamp(), load_id, F.lit(None), F.lit(PLANNED))
        store.replace_partitions("load_log", plan)
        _run_load(store, matching, load_id)
    return load_id


def loaded_ids(store: TableStore) -> DataFrame:
    """Ids of the loads that added files to the raw table."""
    return store.read("load_log").where(F.col("status") == "loaded").select("load_id").distinct()


def raw_rows(store: TableStore, load_id: str = None) -> DataFrame:
    raw = store.read("raw_tracks")
    if load_id is not None:
        raw = raw.where(F.col("load_id") == load_id)
    return raw.select(*[f.name for f in LOADED_RAW_SCHEMA.fields])


def bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every matching landed file into a fresh raw table and return it.

    Malformed files are skipped and logged.
    """
    store = load_store(spark, new_workdir(spark, "bulk-load"))
    load_files(store, read_table(spark, data_dir, "stage_files"), on_error="skip")
    return raw_rows(store)
