"""Chart tables checked against the raw documents, in tables of Spark's catalog.

Both sides are stored bucketed by a digest of the compared columns.  The tables
then meet without another shuffle, however often the comparison is read.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.functions.audit import run_timestamp
from chartline.plans.transform import chart_rows
from chartline.schemas import CHART_COLUMNS
from chartline.session import new_workdir, read_table

COMPARED = [c for c in CHART_COLUMNS if c != "load_timestamp"]
COMPARED_DDL = """song_title STRING, artists STRING, track_id STRING, popularity BIGINT,
    song_duration_mins STRING, track_number BIGINT, release_date DATE"""
CHARTED_DDL = "n_chart_rows BIGINT, first_charted TIMESTAMP_NTZ, last_charted TIMESTAMP_NTZ"


def create_tables(spark: SparkSession, namespace: str, location: str, buckets: int) -> None:
    """Create the namespace and its tables where they are absent; existing ones keep their rows."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    bucketed = f"USING parquet CLUSTERED BY (row_key) SORTED BY (row_key) INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.expected (row_key STRING, {COMPARED_DDL}) {bucketed}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.charted (row_key STRING, {COMPARED_DDL}, {CHARTED_DDL}) {bucketed}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.one_sided ({COMPARED_DDL}, status STRING, {CHARTED_DDL}) USING parquet")


def row_key() -> Column:
    """Digest of the compared columns; NULLs are equal, texts compare exactly."""
    return F.sha2(F.to_json(F.struct(*COMPARED), {"ignoreNullFields": "false"}), 256)


def fill_table(rows: DataFrame, table: str) -> None:
    """Replace a bucketed table's rows; columns go by their position."""
    spark = rows.sparkSession
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    # Spread as the buckets are, so that each becomes one file.
    rows.repartition(int(detail["Num Buckets"]), "row_key").write.insertInto(table, overwrite=True)


def compared_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """One row for each distinct combination on either side, and where it is found."""
    expected = spark.table(f"{namespace}.expected").alias("e")
    charted = spark.table(f"{namespace}.charted").alias("c")
    status = F.when(F.col("c.row_key").isNull(), "raw_only").when(F.col("e.row_key").isNull(), "chart_only").otherwise("both")
    in_chart = F.col("c.row_key").isNotNull()
    return expected.join(charted, F.col("e.row_key") == F.col("c.row_key"), "full").select(
        *(F.when(in_chart, F.col(f"c.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in COMPARED),
        status.alias("status"),
        F.coalesce("n_chart_rows", F.lit(0)).alias("n_chart_rows"),
        "first_charted",
        "last_charted",
    )


def check_charts(raw: DataFrame, charts: DataFrame, namespace: str, location: str, buckets: int) -> DataFrame:
    """Compare chart rows with what the raw documents give.

    Rows that only one side has go to the table ``one_sided``.
    """
    spark = raw.sparkSession
    create_tables(spark, namespace, location, buckets)
    expected = chart_rows(raw, run_timestamp()).select(*COMPARED).distinct()
    fill_table(expected.select(row_key().alias("row_key"), *COMPARED), f"{namespace}.expected")
    loaded = F.col("load_timestamp")
    charted = charts.groupBy(*COMPARED).agg(F.count(F.lit(1)), F.min(loaded), F.max(loaded))
    fill_table(charted.select(row_key().alias("row_key"), "*"), f"{namespace}.charted")
    compared = compared_rows(spark, namespace)
    compared.where("status != 'both'").write.insertInto(f"{namespace}.one_sided", overwrite=True)
    return compared


def chart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of both chart tables against all raw documents, in a namespace of this run."""
    charts = read_table(spark, data_dir, "chart_history").select(*CHART_COLUMNS)
    charts = charts.unionByName(read_table(spark, data_dir, "chart_current").select(*CHART_COLUMNS))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    raw = read_table(spark, data_dir, "raw_tracks")
    return check_charts(raw, charts, f"chart_audit_{uuid.uuid4().hex}", new_workdir(spark, "chart-audit"), buckets)
