"""Which landed files the raw table holds, and which raw documents the landing area lacks.

A file counts as loaded when one load has all of its elements, each at least as
often as the file.  Elements are compared as JSON values through a digest of
their canonical text.  Files with equal elements, and loads with equal rows, are
compared once.  Each distinct file is looked up by its rarest element, so that
an element found in every load, such as an empty track, pairs nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions import json as js
from chartline.functions.names import DEFAULT_SNAPSHOT_GLOB, matches_glob
from chartline.operators.fingerprint import FINGERPRINT_COLUMNS, bag_fingerprint_aggs
from chartline.session import cut_lineage, read_table


def value_digest(value: Column) -> Column:
    """Digest of a variant that equal JSON values share, whatever their key order and layout."""
    return F.sha2(js.json_text(value), 256)


def file_contents(files: DataFrame, glob: str) -> DataFrame:
    """``path`` and the sorted element digests of every matching file; null when it is no JSON array."""
    matching = files.where(matches_glob(F.col("path"), glob))
    parsed = js.with_parsed(matching, js.plain_numbers(F.col("content")), "array", strict=False)
    return parsed.select("path", F.array_sort(F.transform(js.as_array(F.col("array")), value_digest)).alias("digests"))


def load_contents(raw: DataFrame) -> tuple:
    """Distinct loads, and how often each document occurs in them.

    The first has ``load`` (the earliest load date of equal loads) and
    ``n_loads``, the second ``load``, ``digest`` and ``has``.
    """
    parsed = js.with_parsed(raw, js.plain_numbers(F.col("track")), strict=False).where("doc is not null")
    rows = parsed.select("load_date", value_digest(F.col("doc")).alias("digest"))
    counts = cut_lineage(rows.groupBy("load_date", "digest").agg(F.count(F.lit(1)).alias("has")))
    prints = counts.groupBy("load_date").agg(*bag_fingerprint_aggs(F.concat_ws(":", "digest", F.col("has").cast("string"))))
    loads = prints.groupBy(*FINGERPRINT_COLUMNS).agg(F.min("load_date").alias("load"), F.count(F.lit(1)).alias("n_loads"))
    loads = cut_lineage(loads.select("load", "n_loads"))
    return loads, counts.join(loads.select(F.col("load").alias("load_date")), "load_date").withColumnRenamed("load_date", "load")


def holding_loads(contents: DataFrame, raw: DataFrame) -> DataFrame:
    """For each distinct non-empty content that some load holds: ``content``, ``n_loads`` and ``first_load``.

    ``contents`` has ``content`` (an id) and ``digests``.
    """
    needs = contents.select("content", F.explode("digests").alias("digest"))
    needs = cut_lineage(needs.groupBy("content", "digest").agg(F.count(F.lit(1)).alias("needs")))
    loads, documents = load_contents(raw)
    found = documents.groupBy("digest").agg(F.count(F.lit(1)).alias("spread"))
    rarest = (
        needs.join(found, "digest", "left")
        .groupBy("content")
        .agg(
            F.min_by(F.struct("digest", "needs"), F.struct("spread", "digest")).alias("rarest"),
            F.count(F.lit(1)).alias("n_digests"),
            F.count("spread").alias("n_found"),
        )
        .where("n_found = n_digests")
        .select("content", "n_digests", "rarest.*")
    )
    candidates = rarest.join(documents, "digest").where("has >= needs").select("content", "load", "n_digests")
    held = (
        candidates.join(needs, "content")
        .join(documents, ["load", "digest"])
        .where("has >= needs")
        .groupBy("content", "load", "n_digests")
        .count()
        .where("count = n_digests")
    )
    return held.join(loads, "load").groupBy("content").agg(F.sum("n_loads").alias("n_loads"), F.min("load").alias("first_load"))


def reconcile(files: DataFrame, raw: DataFrame, glob: str = DEFAULT_SNAPSHOT_GLOB) -> DataFrame:
    """Status of every landed file that matches ``glob``.

    ``status`` is ``malformed`` (no JSON array), ``empty``, ``loaded`` or
    ``missing``.  Only loaded files are safe to clean up.  ``n_loads`` counts the
    loads that hold the file, ``first_load`` is the earliest.
    """
    described = cut_lineage(file_contents(files, glob))
    content = F.sha2(F.array_join("digests", ","), 256)
    described = described.withColumn("content", F.when(F.size("digests") > 0, content))
    distinct = described.where("content is not null").groupBy("content").agg(F.first("digests").alias("digests"))
    status = (
        F.when(F.col("digests").isNull(), "malformed")
        .when(F.size("digests") == 0, "empty")
        .when(F.col("n_loads").isNotNull(), "loaded")
        .otherwise("missing")
    )
    return described.join(holding_loads(distinct, raw), "content", "left").select(
        "path",
        status.alias("status"),
        F.when(F.col("digests").isNotNull(), F.size("digests")).alias("n_elements"),
        F.coalesce("n_loads", F.lit(0)).alias("n_loads"),
        "first_load",
    )


def landed_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed snapshot files the raw table holds, which are still to load, and which are broken."""
    return reconcile(read_table(spark, data_dir, "stage_files"), read_table(spark, data_dir, "raw_tracks"))
