"""Continuous ingest of landed snapshot files into the raw table.

The stage folder is read as a file stream (whole files, filtered by the
snapshot glob, oldest first).  Each micro-batch is loaded with
:func:`chartline.plans.load.load_files` under the load id ``batch-<id>``, so a
replayed batch replaces its own raw partition.  The same query with
``trigger(availableNow=True)`` is the bulk load: a rerun from the same
checkpoint finds no new files and adds nothing.  Optionally Spark archives or
deletes files once their batch has committed (``cleanSource``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartline.functions import audit
from chartline.functions.names import DEFAULT_SNAPSHOT_GLOB
from chartline.plans.load import load_files
from chartline.sources.stage import relative_path
from chartline.sources.tables import TableStore


def stage_stream(
    spark: SparkSession,
    stage_uri: str,
    glob: str = DEFAULT_SNAPSHOT_GLOB,
    max_files_per_trigger: int = None,
    max_bytes_per_trigger: int = None,
    clean_source: str = None,
    archive_uri: str = None,
) -> DataFrame:
    """Newly landed files as a stream of (path, modified_at, content) rows."""
    reader = (
        spark.readStream.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        # A file may land long after newer ones; by default such files are skipped.
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if archive_uri:
            reader = reader.option("sourceArchiveDir", archive_uri)
    files = reader.text(stage_uri, wholetext=True)
    # The metadata column escapes names as in a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(
        relative_path(path, stage_uri).alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("content"),
    )


def start_ingest(
    spark: SparkSession,
    stage_uri: str,
    store: TableStore,
    checkpoint: str,
    glob: str = DEFAULT_SNAPSHOT_GLOB,
    on_error: str = "skip",
    available_now: bool = True,
    processing_time: str = None,
    max_files_per_trigger: int = None,
    max_bytes_per_trigger: int = None,
    clean_source: str = None,
    archive_uri: str = None,
) -> StreamingQuery:
    """Start loading newly landed files into ``store``'s raw table.

    ``available_now`` processes everything present and stops; otherwise the
    query runs every ``processing_time`` (for example ``"1 minute"``).  A batch
    costs seconds however small it is, so many small files are better limited
    by ``max_bytes_per_trigger`` than by their number.
    """
    store.create("raw_tracks")
    store.create("load_log")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_files(
            store,
            batch,
            glob="*",
            on_error=on_error,
            load_time=audit.run_timestamp(),
            load_id=f"batch-{batch_id:012d}",
        )

    files = stage_stream(spark, stage_uri, glob, max_files_per_trigger, max_bytes_per_trigger, clean_source, archive_uri)
    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(spark: SparkSession, stage_uri: str, store: TableStore, checkpoint: str, **options) -> None:
    """Process every file landed so far and wait for the query to finish."""
    query = start_ingest(spark, stage_uri, store, checkpoint, available_now=True, **options)
    query.awaitTermination()
