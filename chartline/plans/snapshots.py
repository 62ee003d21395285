"""Snapshot files: from captured responses to dated JSON array files and back."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions import audit
from chartline.functions.names import snapshot_date_from_name
from chartline.plans.charts import page_snapshot_files
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources import captures as cap
from chartline.sources import stage
from chartline.sources.sink import json_array_text, write_named_files


def write_snapshot_files(elements: DataFrame, stage_uri: str) -> DataFrame:
    """Write one JSON array file per playlist and day under ``<stage>/<playlist_id>/``.

    ``elements`` has playlist_id, file_name, position and element.  Existing
    names are never rewritten.  Returns the files written.
    """
    files = elements.groupBy("playlist_id", "file_name").agg(
        json_array_text(F.col("element"), F.col("position")).alias("text")
    )
    return write_named_files(
        files.select(F.concat_ws("/", "playlist_id", "file_name").alias("rel_path"), "text"), stage_uri
    )


def capture_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot elements of every playlist and capture day, written as files to a fresh stage.

    Captures that are not usable (errors, timeouts, cut-off bodies) are
    skipped and counted; the count and the files written go to a run summary
    table beside the stage.  Returns the elements.
    """
    elements = cut_lineage(page_snapshot_files(spark, data_dir))
    root = new_workdir(spark, "snapshot-files")
    written = write_snapshot_files(elements, f"{root}/stage").agg(
        F.count(F.lit(1)).alias("files_written"), F.sum("bytes").alias("bytes_written")
    )
    skipped = skipped_captures(spark, data_dir)
    written.withColumn("skipped_captures", F.lit(skipped)).write.mode("append").parquet(f"{root}/run_summary")
    return elements


def skipped_captures(spark: SparkSession, data_dir: str) -> int:
    """Captures that are not usable and were left out of snapshot files."""
    return cap.parse_captures(read_table(spark, data_dir, "playlist_captures")).where(~F.col("usable")).count()


def dated_elements(files: DataFrame) -> DataFrame:
    """Elements of matching, parseable files with the snapshot date in their name."""
    elems = stage.stage_elements(files, keep_malformed=False)
    return elems.withColumn("snapshot_date", snapshot_date_from_name(F.col("path")))


def write_dated_arrays(elements: DataFrame, root: str) -> DataFrame:
    """Write elements as JSON array files named ``..._<YYYY-MM-DD>.json``.

    One file per snapshot date and source array, so no file grows with the
    size of a day; a run token in each name keeps names from being reused.
    Files of elements without a date carry none in their name.
    """
    token = uuid.uuid4().hex[:12]
    arrays = elements.groupBy("snapshot_date", "path").agg(
        json_array_text(F.col("element"), F.col("pos")).alias("text")
    )
    date = F.date_format("snapshot_date", "yyyy-MM-dd")
    rel = F.concat(
        F.coalesce(date, F.lit("undated")),
        F.lit(f"/snap-{token}-"),
        F.abs(F.xxhash64("path")).cast("string"),
        F.coalesce(F.concat(F.lit("_"), date), F.lit("")),
        F.lit(".json"),
    )
    return write_named_files(arrays.select(rel.alias("rel_path"), "text"), root)


def write_and_read_back(files: DataFrame, root: str) -> DataFrame:
    """Write the elements of landed files as dated array files under ``root``, then read every written file."""
    spark = files.sparkSession
    if not write_dated_arrays(dated_elements(files), root).count():
        return spark.createDataFrame([], "snapshot_date date, element string")
    back = stage.scan_stage(spark, root, glob="*.json")
    read_back = stage.stage_elements(back, glob="*.json", keep_malformed=False)
    return read_back.select(snapshot_date_from_name(F.col("path")).alias("snapshot_date"), "element")


def snapshot_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed elements written as dated array files and read back."""
    return write_and_read_back(read_table(spark, data_dir, "stage_files"), new_workdir(spark, "roundtrip"))


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track elements of landed files and of captured responses, stacked with duplicates."""
    staged = stage.stage_elements(read_table(spark, data_dir, "stage_files"), keep_malformed=False).select(
        F.lit("stage").alias("source"), F.col("path").alias("source_ref"), "pos", "element"
    )
    captured = cap.response_items(read_table(spark, data_dir, "playlist_captures")).select(
        F.lit("capture").alias("source"), F.col("capture_id").cast("string").alias("source_ref"), "pos", "element"
    )
    return staged.unionByName(captured)


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records re-stamped with a fresh row id and one load time for the statement."""
    raw = read_table(spark, data_dir, "raw_tracks").select("track")
    return audit.with_audit_columns(raw, audit.run_timestamp())
