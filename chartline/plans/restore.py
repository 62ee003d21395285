"""Landing files rebuilt from the raw table, for readers that still expect them after a cleanup."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions import json as js
from chartline.functions.names import file_name
from chartline.session import new_workdir, read_table
from chartline.sources import stage
from chartline.sources.array_files import write_array_files


def load_file_name(load_date):
    """``chart_load-<time>_<YYYY-MM-DD>.json``, down to the microsecond, so each load has its own."""
    time = F.date_format(load_date, "yyyyMMdd'T'HHmmssSSSSSS")
    named = F.concat(F.lit("chart_load-"), time, F.lit("_"), F.date_format(load_date, "yyyy-MM-dd"), F.lit(".json"))
    return F.coalesce(named, F.lit("chart_load-undated.json"))


def restore_loads(raw: DataFrame, root: str, batch: str = "restored") -> DataFrame:
    """Write each load's documents as one JSON array file under ``<root>/landing/<batch>``.

    Rows without a load date share one file.  Text that is not valid JSON is
    left out and stored under ``<root>/rejected``; those rows are returned.  A
    rerun after a failure writes each file once.
    """
    report = f"{root}/rejected/{uuid.uuid4().hex}"
    checked = raw.withColumn("valid", F.try_parse_json("track").isNotNull())
    rejected = checked.where("not valid").select("row_id", "load_date", "track")
    rejected.write.parquet(report)
    files = checked.where("valid").select(load_file_name(F.col("load_date")).alias("file_name"), F.col("track").alias("element"))
    write_array_files(files, f"{root}/landing", batch)
    return raw.sparkSession.read.schema(rejected.schema).parquet(report)


def restored_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every element of the landing files under ``root`` that readers see, with the load it belongs to."""
    files = stage.scan_stage(spark, f"{root}/landing")
    name = file_name(F.col("path"))
    stamp = F.regexp_extract(name, r"load-(\d{8}T\d{12})_", 1)
    elements = stage.stage_elements(files).select("path", "element")
    return js.with_parsed(elements, F.col("element")).select(
        F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmssSSSSSS")).cast("timestamp_ntz").alias("load_date"),
        name.alias("file_name"),
        js.get_string(F.col("doc"), "$.track.id").alias("track_id"),
        "element",
    )


def restored_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landing file for every load of the raw table, written together and read back."""
    root = new_workdir(spark, "restore")
    restore_loads(read_table(spark, data_dir, "raw_tracks"), root)
    return restored_elements(spark, root)
