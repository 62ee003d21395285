"""Path-based Parquet tables for raw, current and history chart data.

``create`` keeps an existing table, ``reset`` and ``truncate`` empty one while
keeping its schema (a missing table is no error), ``append`` adds rows and
``replace_partitions`` overwrites only the partitions present in the new rows,
which makes replays of the same batch idempotent.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from chartline.schemas import CHART_SCHEMA, LOADED_RAW_SCHEMA

# The current table keeps one partition per transform run.
CURRENT_SCHEMA = T.StructType(list(CHART_SCHEMA.fields) + [T.StructField("run_id", T.StringType())])
CURRENT_PARTITIONS = ["run_id"]

# History rows carry their chart week and the archive batch that wrote them.
# Partitions follow archive batches (about one per week), which keeps the
# directory count at one per rollover; week filters still skip row groups
# through the Parquet statistics of ``week_ending``.
HISTORY_SCHEMA = T.StructType(
    list(CHART_SCHEMA.fields)
    + [T.StructField("week_ending", T.DateType()), T.StructField("archive_id", T.StringType())]
)
HISTORY_PARTITIONS = ["archive_id"]

# Raw rows are written in load batches so a replayed batch replaces itself.
RAW_TABLE_SCHEMA = T.StructType(list(LOADED_RAW_SCHEMA.fields) + [T.StructField("load_id", T.StringType())])
RAW_PARTITIONS = ["load_id"]

POINTER_SCHEMA = "version bigint, folder string"

TABLE_LAYOUTS = {
    "raw_tracks": (RAW_TABLE_SCHEMA, RAW_PARTITIONS),
    "chart_current": (CURRENT_SCHEMA, CURRENT_PARTITIONS),
    "chart_history": (HISTORY_SCHEMA, HISTORY_PARTITIONS),
}


class TableStore:
    """A folder of Parquet tables with fixed schemas and partitioning."""

    def __init__(self, spark: SparkSession, root: str, layouts=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layouts = dict(TABLE_LAYOUTS if layouts is None else layouts)
        self._present = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str) -> T.StructType:
        return self.layouts[name][0]

    def partitions(self, name: str):
        return self.layouts[name][1]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.schema(self.schema(name)).parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def _writer(self, df: DataFrame, name: str):
        parts = self.partitions(name)
        rows = df.select(*[f.name for f in self.schema(name).fields])
        if not parts:
            return rows.write
        # Rebalance on the partition columns so each partition is written by
        # few tasks (few files), while adaptive execution splits a hot
        # partition over several tasks instead of one.
        return rows.hint("rebalance", *parts).write.partitionBy(*parts)

    def create(self, name: str) -> None:
        """Create the table empty when absent; an existing table keeps its rows."""
        if name in self._present:
            return
        if not self.exists(name):
            self._writer(self._empty(name), name).mode("ignore").parquet(self.path(name))
        self._present.add(name)

    def reset(self, name: str) -> None:
        """Replace the table with an empty one of the same schema."""
        self._writer(self._empty(name), name).mode("overwrite").parquet(self.path(name))

    def truncate(self, name: str) -> bool:
        """Empty the table if it exists; a missing table is no error."""
        if not self.exists(name):
            return False
        self.reset(name)
        return True

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(df, name).mode("append").parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions that ``df`` holds rows for."""
        (
            self._writer(df, name)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path(name))
        )

    def publish(self, name: str, df: DataFrame) -> None:
        """Replace the whole table by ``df``, which may be computed from it.

        The rows go to a folder of their own, and a pointer to it is added
        last.  Until then readers see the earlier rows, also after a crash.
        """
        folder = uuid.uuid4().hex
        df.select(*[f.name for f in self.schema(name).fields]).write.parquet(f"{self.path(name)}/{folder}")
        latest = self._latest(name)
        pointer = self.spark.createDataFrame([(latest[0] + 1 if latest else 1, folder)], POINTER_SCHEMA)
        pointer.coalesce(1).write.mode("append").parquet(f"{self.path(name)}-versions")

    def _latest(self, name: str):
        try:
            pointers = self.spark.read.schema(POINTER_SCHEMA).parquet(f"{self.path(name)}-versions")
        except AnalysisException:
            return None
        return pointers.orderBy(F.desc("version")).first()

    def published(self, name: str) -> DataFrame:
        """The rows last published, none when nothing was."""
        latest = self._latest(name)
        if latest is None:
            return self._empty(name)
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.path(name)}/{latest['folder']}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0


def run_id_of(load_timestamp) -> "F.Column":
    """Partition label of a transform run, derived from its shared load time."""
    return F.date_format(load_timestamp, "yyyyMMdd'T'HHmmssSSSSSS")


def run_id_for(load_time) -> str:
    """The same label as :func:`run_id_of`, computed on the driver for a known run time."""
    return load_time.strftime("%Y%m%dT%H%M%S") + f"{load_time.microsecond:06d}"
