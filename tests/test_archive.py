"""The archive that follows the change feed: order, idle cut-offs and failures."""

import datetime as dt
import os

import pytest
from chartline.schemas import CHART_SCHEMA
from chartline.sources.tables import TableStore, run_id_of
from chartline.streaming import archive
from tests.helpers import bag, duck, duck_rows

FRIDAYS = [dt.date(2024, 5, 3) + dt.timedelta(days=7 * i) for i in range(6)]


@pytest.fixture()
def table(spark, scratch):
    """A store, the feed's checkpoint, and a function that appends made-up tracks to the current table."""
    store = TableStore(spark, os.path.join(scratch, "tables"), archive.ARCHIVE_LAYOUT)

    def append(day, *ids):
        rows = [("song", "A", i, 5, "00:01:00", 1, None, dt.datetime(2024, 5, day)) for i in ids]
        df = spark.createDataFrame(rows, CHART_SCHEMA)
        store.append("chart_current", df.withColumn("run_id", run_id_of(df["load_timestamp"])))

    return store, os.path.join(scratch, "checkpoint"), append


def archived(store):
    rows = archive.archived_rows(store).collect()
    return sorted((r["archive_no"], r["week_ending"], r["track_id"]) for r in rows)


def test_each_cut_off_archives_what_is_new(table):
    store, checkpoint, append = table
    append(1, "a", "a")
    archive.archive_week(store, checkpoint, FRIDAYS[0])
    archive.archive_week(store, checkpoint, FRIDAYS[1])  # nothing was appended
    append(12, "b")
    append(13, "c")
    archive.archive_week(store, checkpoint, FRIDAYS[2])
    assert store.count("chart_current") == 0
    assert archived(store) == [(1, FRIDAYS[0], "a"), (1, FRIDAYS[0], "a"), (2, FRIDAYS[2], "b"), (2, FRIDAYS[2], "c")]


def test_failures_neither_skip_nor_repeat_rows(table, monkeypatch):
    store, checkpoint, append = table
    append(1, "a")
    write = store.replace_partitions

    def lost_after_history_write(name, df):
        write(name, df)
        raise OSError("lost")

    monkeypatch.setattr(store, "replace_partitions", lost_after_history_write)
    with pytest.raises(Exception, match="lost"):
        archive.archive_week(store, checkpoint, FRIDAYS[0])
    monkeypatch.undo()
    assert store.count("chart_current") == 1  # not emptied before the feed has committed
    archive.archive_week(store, checkpoint, FRIDAYS[0])
    assert archived(store) == [(1, FRIDAYS[0], "a")]

    append(8, "b")
    monkeypatch.setattr(store, "reset", lambda name: 1 / 0)  # lost between history write and emptying
    with pytest.raises(ZeroDivisionError):
        archive.archive_week(store, checkpoint, FRIDAYS[1])
    monkeypatch.undo()
    append(15, "c")
    archive.archive_week(store, checkpoint, FRIDAYS[2])
    assert store.count("chart_current") == 0
    assert archived(store) == [(1, FRIDAYS[0], "a"), (2, FRIDAYS[1], "b"), (3, FRIDAYS[2], "c")]
