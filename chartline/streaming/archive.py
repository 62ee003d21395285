"""Archive of the current chart table, driven by its change feed.

The current table's files are read as a stream, whose checkpoint remembers
which rows are archived.  Rows go to history under the number of their
micro-batch, so a batch that is repeated after a failure replaces itself.  The
current table is emptied once the stream has committed.  Emptying takes nothing
from the feed, as every row in the table has passed through it by then.  The
functions assume that nothing is appended while they run.
"""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.schemas import CHART_COLUMNS, CHART_SCHEMA
from chartline.sources.tables import CURRENT_PARTITIONS, CURRENT_SCHEMA, TableStore

ARCHIVE_SCHEMA = T.StructType(
    list(CHART_SCHEMA.fields)
    + [
        T.StructField("week_ending", T.DateType()),
        T.StructField("archive_no", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
ARCHIVE_LAYOUT = {
    "chart_current": (CURRENT_SCHEMA, CURRENT_PARTITIONS),
    "chart_archive": (ARCHIVE_SCHEMA, ["batch_id"]),
}


def archive_new_rows(store: TableStore, checkpoint: str, cut_off: _dt.date) -> None:
    """Add the rows appended since the last archive to history; nothing happens when there are none.

    The rows are labelled with the day of the ``cut_off`` and the next archive number.
    """

    def add_to_history(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():  # emptying the table may leave a file without rows
            return
        earlier = store.read("chart_archive").where(F.col("batch_id") < batch_id).select("batch_id").distinct().count()
        labels = {
            "week_ending": F.lit(cut_off),
            "archive_no": F.lit(earlier + 1),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
        store.replace_partitions("chart_archive", batch.withColumns(labels))

    store.create("chart_current")
    store.create("chart_archive")
    feed = (
        store.spark.readStream.schema(CHART_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", "36500d")  # by default, files much older than the newest are skipped
        .parquet(store.path("chart_current"))
    )
    query = feed.writeStream.foreachBatch(add_to_history).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def archive_week(store: TableStore, checkpoint: str, cut_off: _dt.date) -> None:
    """The weekly archive: new rows go to history, then the current table is emptied.

    After a failure at any point the next run takes up where this one stopped.
    """
    archive_new_rows(store, checkpoint, cut_off)
    store.reset("chart_current")


def archived_rows(store: TableStore) -> DataFrame:
    return store.read("chart_archive").select(*CHART_COLUMNS, "week_ending", "archive_no")
