"""Reports over captured playlist API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions.names import snapshot_file_name
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources import captures as cap


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "playlist_captures")


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per playlist item of every decodable response, keeping only its track."""
    return cap.response_items(_captures(spark, data_dir))


def validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable or not, per capture: timeout, http_error, malformed, duplicate or ok.

    Captures that are not ``ok`` are written, whole and with their status, to
    a fresh quarantine table under the shared checkpoint folder.
    """
    captures = _captures(spark, data_dir)
    statuses = cut_lineage(cap.capture_status(captures))
    quarantine = new_workdir(spark, "capture-quarantine")
    bad = statuses.where(F.col("status") != "ok").select("capture_id", "status")
    bad.join(captures, "capture_id").write.mode("append").parquet(quarantine)
    return statuses


def file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot file name of each playlist and capture day."""
    c = _captures(spark, data_dir).select("playlist_id", F.to_date("requested_at").alias("capture_date"), "market")
    per_day = c.groupBy("playlist_id", "capture_date").agg(F.min("market").alias("market"))
    return per_day.select(
        "playlist_id", "capture_date", snapshot_file_name(F.col("market"), F.col("capture_date")).alias("file_name")
    )
