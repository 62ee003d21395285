"""Playlist snapshots published from the stream of captured pages.

The pages kept of each snapshot live in Spark's keyed state, with a timer.  A
snapshot is published as soon as its last page is there, or as it stands when
its waiting time is over; whatever changes later is published again.  Each
publication has a number within its snapshot, and the last one counts.  Late
pages are never dropped, so the outcome doesn't depend on the order of arrival.
"""

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chartline.functions import json as js
from chartline.operators.latest import first_by
from chartline.sources.captures import PAGE_SIZE, parse_captures
from chartline.sources.tables import TableStore
from chartline.streaming.counters import capture_stream

PAGE_FIELDS = ["requested", "capture_id", "total", "n_items", "track_ids"]
PAGE_STATE = "requested bigint, capture_id bigint, total int, n_items int, track_ids array<string>"
EDITION_SCHEMA = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("track_ids", T.ArrayType(T.StringType())),
        T.StructField("edition", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
EDITION_LAYOUT = {"editions": (EDITION_SCHEMA, ["batch_id"])}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def assemble(pages: dict) -> tuple:
    """Total, number of items, completeness and track ids of a snapshot, given its kept pages by offset."""
    ordered = [pages[o] for o in sorted(pages, key=lambda o: (o is not None, o or 0))]
    total = pages[0].total if 0 in pages else None
    n_items = sum(p.n_items for p in ordered)
    whole = total is not None and n_items == total and set(pages) == set(range(0, total, PAGE_SIZE))
    return total, n_items, whole, [t for p in ordered for t in p.track_ids]


def _preference(page) -> tuple:
    """Greatest for the page to keep: the latest request, then the smallest capture id."""
    return page.requested, page.capture_id is not None, -(page.capture_id or 0)


class EditionProcessor(StatefulProcessor):
    """Keeps the pages of one snapshot and publishes it."""

    def __init__(self, waiting_ms: int):
        self.waiting_ms = waiting_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page_offset string", PAGE_STATE)
        self.status = handle.getValueState("status", "edition bigint, waiting boolean")

    def _publish(self, key, pages: dict):
        edition = self.status.get()[0] + 1 if self.status.exists() else 1
        self.status.update((edition, False))
        yield Row(*EDITION_SCHEMA.names[:-1])(*key, *assemble(pages), edition)

    def _kept(self) -> dict:
        return {None if k[0] == "none" else int(k[0]): Row(*PAGE_FIELDS)(*v) for k, v in self.pages.iterator()}

    def handleInputRows(self, key, rows, timerValues):
        pages = self._kept()
        changed = False
        for row in rows:
            kept = pages.get(row.page_offset)
            if kept is None or _preference(row) > _preference(kept):
                page = Row(*PAGE_FIELDS)(*(row[c] for c in PAGE_FIELDS))
                pages[row.page_offset] = page
                self.pages.updateValue(("none" if row.page_offset is None else str(row.page_offset),), tuple(page))
                changed = True
        if not changed:
            return
        if not self.status.exists():
            self.status.update((0, True))
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.waiting_ms)
        if assemble(pages)[2] or not self.status.get()[1]:
            yield from self._publish(key, pages)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        if self.status.get()[1]:
            yield from self._publish(key, self._kept())

    def close(self) -> None:
        pass


def usable_pages(captures: DataFrame) -> DataFrame:
    """The usable captures, with what an edition needs of each."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return parse_captures(captures).where("usable").select(
        "playlist_id",
        "snapshot_date",
        "page_offset",
        F.coalesce(F.timestamp_diff("MICROSECOND", epoch, F.col("requested_at")), F.lit(-(2**62))).alias("requested"),
        F.col("capture_id").cast("bigint").alias("capture_id"),
        "total",
        F.size("items").alias("n_items"),
        F.transform("items", lambda it: js.get_string(it, "$.track.id")).alias("track_ids"),
    )


def start_editions(captures: DataFrame, store: TableStore, checkpoint: str, waiting_ms: int) -> StreamingQuery:
    """Start publishing the snapshots of a stream of captures to the table ``editions``.

    A batch that is repeated after a failure replaces what it published.
    """
    store.create("editions")
    spark = captures.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace_partitions("editions", batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    published = usable_pages(captures).groupBy("playlist_id", "snapshot_date").transformWithState(
        EditionProcessor(waiting_ms), T.StructType(EDITION_SCHEMA.fields[:-1]), "Append", "ProcessingTime"
    )
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # timers need it; a query keeps the setting that it started with
    try:
        return published.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stop_when_idle(query: StreamingQuery, waiting_ms: int) -> None:
    """Stop a query once everything present is read and every waiting time is over."""
    last_input = time.time()
    while query.isActive:
        progress = query.lastProgress
        if progress is None or progress["numInputRows"]:
            last_input = time.time()
        elif time.time() - last_input > waiting_ms / 1000 + 1:
            break
        time.sleep(0.2)
    query.stop()
    if query.exception():
        raise query.exception()


def latest_editions(store: TableStore) -> DataFrame:
    """Each snapshot as last published."""
    values = ["total", "n_items", "complete", "track_ids"]
    return first_by(store.read("editions"), ["playlist_id", "snapshot_date"], [-F.col("edition")], values)


def run_editions(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, waiting_ms: int = 1000, **opts) -> None:
    """Publish the snapshots of all captures that are present, then stop."""
    query = start_editions(capture_stream(spark, source_dir, **opts), store, checkpoint, waiting_ms)
    stop_when_idle(query, waiting_ms)
