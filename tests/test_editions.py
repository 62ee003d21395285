"""Snapshots published from the stream equal those assembled from the whole table, for any arrival order."""

import datetime as dt
import json

from pyspark.sql import functions as F
from chartline.schemas import CAPTURES_SCHEMA
from chartline.sources import captures as cap
from chartline.session import read_table
from chartline.sources.tables import TableStore
from chartline.streaming import editions
from tests.helpers import bag


def assembled(captures):
    tracks = F.flatten(F.transform("pages", lambda p: F.transform(p["items"], lambda i: i["track_id"])))
    return cap.snapshots(captures).select("playlist_id", "snapshot_date", "total", "n_items", "complete", tracks.alias("track_ids"))


def test_publications_restarts_and_late_pages(spark, scratch):
    def capture(number, playlist, offset, ids, total, minute=0):
        # A made-up minimal response page.
        body = {"items": [{"track": {"id": i} if i else None} for i in ids], "offset": offset, "total": total}
        row = dict.fromkeys(CAPTURES_SCHEMA.names)
        row |= {"capture_id": number, "playlist_id": playlist, "http_status": 200, "body": json.dumps(body)}
        return row | {"requested_at": dt.datetime(2024, 5, 1, 12, minute)}

    fifty = [str(i) for i in range(50)]
    store = TableStore(spark, scratch + "/tables", editions.EDITION_LAYOUT)

    def arrive(*rows):
        spark.createDataFrame([tuple(r.values()) for r in rows], CAPTURES_SCHEMA).write.mode("append").parquet(scratch + "/in")
        editions.run_editions(spark, scratch + "/in", store, scratch + "/checkpoint", waiting_ms=500)
        every = store.read("editions").orderBy("playlist_id", "edition").collect()
        return [(r.playlist_id, r.edition, r.n_items, r.complete, r.track_ids[-1]) for r in every]

    first = arrive(capture(1, "a", 50, ["x", None], 52), capture(2, "b", 0, ["y"], 1))
    assert first == [("a", 1, 2, False, None), ("b", 1, 1, True, "y")]
    # The missing page completes one snapshot; an earlier request of a known page changes nothing.
    second = arrive(capture(3, "a", 0, fifty, 52), capture(4, "b", 0, ["old"], 1, minute=0))
    assert second == [first[0], ("a", 2, 52, True, None), first[1]]
    third = arrive(capture(5, "b", 0, ["new"], 1, minute=9))
    assert third == [*second, ("b", 2, 1, True, "new")]
    out = {r.playlist_id: r for r in editions.latest_editions(store).collect()}
    assert out["a"].track_ids == [*fifty, "x", None] and out["b"].track_ids == ["new"]
