"""Archived song durations corrected from the raw documents.

The chart's own formula gets the seconds of a duration wrong.  The repair looks
up each archived row's track as it was loaded at that time and publishes the
corrected history in one step, so a run that fails leaves the old one whole.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import json as js
from chartline.functions.durations import exact_duration_text
from chartline.plans.typed_documents import value_kind
from chartline.schemas import CHART_COLUMNS, CHART_SCHEMA
from chartline.session import new_workdir, read_table
from chartline.sources.tables import TableStore

REPAIRED_SCHEMA = T.StructType(
    list(CHART_SCHEMA.fields) + [T.StructField("old_duration", T.StringType()), T.StructField("duration_ms", T.LongType())]
)
REPAIR_LAYOUT = {"chart_history": (REPAIRED_SCHEMA, [])}


def loaded_durations(raw: DataFrame) -> DataFrame:
    """The smallest duration that each load gives a track."""
    parsed = js.with_parsed(raw, F.col("track"), "_raw", strict=False)
    found = js.get(F.col("_raw"), "$.track.duration_ms")
    rows = parsed.select(
        js.get_string(F.col("_raw"), "$.track.id").alias("track_id"),
        F.col("load_date").alias("at"),
        F.when(value_kind(found) == "bigint", js.get(found, "$", "bigint")).alias("loaded_ms"),
    )
    return rows.where("track_id is not null and at is not null and loaded_ms >= 0").groupBy("track_id", "at").agg(
        F.min("loaded_ms").alias("loaded_ms")
    )


def durations_at(durations: DataFrame, moments: DataFrame) -> DataFrame:
    """Each track's duration as last loaded by a moment, or else as first loaded after it.

    A track's rows in the window are its loads and moments, not its documents.
    Both directions look back along their own order, which takes one step a
    row; a frame that reaches forward to the end is read again for every row.
    """
    earlier, later = (
        Window.partitionBy("track_id").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        for order in (F.asc("at"), F.desc("at"))
    )
    both = durations.unionByName(moments, allowMissingColumns=True)
    nearest = F.coalesce(F.last("loaded_ms", True).over(earlier), F.last("loaded_ms", True).over(later))
    return both.withColumn("duration_ms", nearest).where("loaded_ms is null").select("track_id", "at", "duration_ms")


def repair_history(store: TableStore, raw: DataFrame) -> None:
    """Publish the history with corrected durations; a rerun keeps what was stored first as ``old_duration``."""
    history = store.published("chart_history")
    repaired = F.col("duration_ms").isNotNull()
    stored = history.withColumn("old_duration", F.when(repaired, F.col("old_duration")).otherwise(F.col("song_duration_mins")))
    stored = stored.drop("duration_ms").withColumn("at", F.col("load_timestamp"))
    moments = stored.select("track_id", "at").dropna().distinct()
    found = stored.join(durations_at(loaded_durations(raw), moments), ["track_id", "at"], "left")
    right = F.coalesce(exact_duration_text(F.col("duration_ms")), F.col("old_duration"))
    store.publish("chart_history", found.withColumn("song_duration_mins", right))


def repaired_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chart history after the repair, with the durations as they were stored."""
    store = TableStore(spark, new_workdir(spark, "duration-repair"), REPAIR_LAYOUT)
    unrepaired = {"old_duration": F.lit(None).cast("string"), "duration_ms": F.lit(None).cast("bigint")}
    store.publish("chart_history", read_table(spark, data_dir, "chart_history").select(*CHART_COLUMNS).withColumns(unrepaired))
    repair_history(store, read_table(spark, data_dir, "raw_tracks"))
    return store.published("chart_history")
