"""Event counts per chart week, a check of the week label on an independent table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions.dates import week_ending
from chartline.session import read_table


def events_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events (repeats counted) per chart week of their UTC timestamp."""
    events = read_table(spark, data_dir, "events")
    return events.groupBy(week_ending(F.col("ts")).alias("week_ending")).agg(F.count(F.lit(1)).alias("n_rows"))
