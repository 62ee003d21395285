"""Captured playlist API responses.

Each capture is one HTTP request for one page of a playlist's tracks.  A
usable capture has status 200 and a body that parses as a JSON object with an
``items`` array.  Pages are assembled into one snapshot per playlist and
capture day: for each page offset the latest capture wins (ties: smallest
capture id), and a snapshot is complete when its pages cover offsets 0, 50,
... below ``total`` and hold ``total`` items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartline.functions import json as js
from chartline.operators.latest import asc, desc_time, first_by

PAGE_SIZE = 50


def parse_captures(captures: DataFrame) -> DataFrame:
    """Captures with the parsed body, its items array and a ``usable`` flag."""
    parsed = js.with_parsed(captures, F.col("body"), strict=False)
    items = js.as_array(F.col("doc"), "$.items")
    usable = (F.col("http_status") == 200) & js.is_object(F.col("doc")) & items.isNotNull()
    return parsed.withColumns(
        {
            "items": items,
            "usable": F.coalesce(usable, F.lit(False)),
            "page_offset": js.get(F.col("doc"), "$.offset", "int"),
            "total": js.get(F.col("doc"), "$.total", "int"),
            "snapshot_date": F.to_date("requested_at"),
        }
    )


def _chart_fields(it):
    return F.struct(
        js.get_string(it, "$.track.id").alias("track_id"),
        js.get_string(it, "$.track.name").alias("track_name"),
        js.get(it, "$.track.explicit", "boolean").alias("explicit"),
        (js.get(it, "$.track").isNull() | F.is_variant_null(js.get(it, "$.track"))).alias("null_track"),
    )


def _whole_track(it):
    return F.struct(js.wrap_track(js.get(it, "$.track")).alias("element"))


#: What a page keeps of each item: the fields of chart reports, the
#: ``{"track": ...}`` wrapper as JSON text, or nothing.
ITEM_FIELDS = {"chart": _chart_fields, "element": _whole_track, "none": None}


def compact_items(items, keep: str) -> "F.Column":
    fields = ITEM_FIELDS[keep]
    return F.transform(items, fields) if fields else F.lit(None)


def kept_pages(captures: DataFrame, keep: str) -> DataFrame:
    """One row per (playlist, snapshot day, offset): the latest usable capture of that page."""
    usable = parse_captures(captures).where("usable").select(
        "playlist_id",
        "snapshot_date",
        "page_offset",
        "capture_id",
        "requested_at",
        "market",
        "total",
        F.size("items").alias("n_items"),
        compact_items(F.col("items"), keep).alias("items"),
    )
    return first_by(
        usable,
        ["playlist_id", "snapshot_date", "page_offset"],
        [desc_time(F.col("requested_at")), asc(F.col("capture_id"))],
        ["capture_id", "requested_at", "market", "total", "n_items", "items"],
    )


def snapshots(captures: DataFrame, keep: str = "chart", page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per playlist and day with a usable capture, with its kept pages.

    Columns: playlist_id, snapshot_date, total, n_pages, capture_ids, n_items,
    complete, market, pages (array of (page_offset, items) sorted by offset).
    ``keep`` names what stays of each item (see ``ITEM_FIELDS``).
    """
    pages = kept_pages(captures, keep)
    snap = pages.groupBy("playlist_id", "snapshot_date").agg(
        F.max(F.when(F.col("page_offset") == 0, F.col("total"))).alias("total"),
        F.count(F.lit(1)).cast("int").alias("n_pages"),
        F.array_sort(F.collect_list("capture_id")).alias("capture_ids"),
        F.sum("n_items").cast("int").alias("n_items"),
        F.count(F.when(F.col("page_offset").isNull(), 1)).alias("null_offsets"),
        F.array_sort(F.collect_list(F.struct("page_offset", "market", "items"))).alias("pages"),
    )
    offsets = F.transform("pages", lambda p: p["page_offset"])
    expected = F.when(
        F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1, F.lit(page_size))
    ).otherwise(F.array().cast("array<int>"))
    complete = (
        (F.col("null_offsets") == 0)
        & (offsets == expected)
        & (F.col("n_items") == F.col("total"))
    )
    return snap.select(
        "playlist_id",
        "snapshot_date",
        "total",
        "n_pages",
        "capture_ids",
        "n_items",
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.col("pages")[0]["market"].alias("market"),
        "pages",
    )


def snapshot_items(snaps: DataFrame) -> DataFrame:
    """One row per item of each snapshot's kept pages, with its chart position."""
    pages = snaps.select("playlist_id", "snapshot_date", "complete", "market", F.explode("pages").alias("p"))
    items = pages.select(
        "playlist_id",
        "snapshot_date",
        "complete",
        "market",
        F.col("p.page_offset").alias("page_offset"),
        F.posexplode("p.items").alias("idx", "it"),
    )
    return items.select(
        "playlist_id",
        "snapshot_date",
        "complete",
        "market",
        (F.col("page_offset") + F.col("idx") + 1).cast("int").alias("position"),
        "it.*",
    )


def response_items(captures: DataFrame) -> DataFrame:
    """One row per element of each response's items array, keeping only its track.

    Every capture with a parseable body holding an items array takes part
    (duplicated captures each give their rows); ``element`` is
    ``{"track": item.track}`` as JSON text.
    """
    parsed = parse_captures(captures).where(F.col("items").isNotNull())
    items = parsed.select("capture_id", "page_offset", F.posexplode("items").alias("pos", "it"))
    return items.select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        (F.col("page_offset") + F.col("pos") + 1).cast("int").alias("chart_position"),
        js.wrap_track(js.get(F.col("it"), "$.track")).alias("element"),
    )


def capture_status(captures: DataFrame) -> DataFrame:
    """Classify every capture: timeout, http_error, malformed, duplicate or ok.

    A duplicate repeats the body of an earlier capture (smaller requested_at,
    ties smaller capture_id) of the same URL; bodies are compared through a
    SHA-256 digest so only digests are shuffled.
    """
    digest = F.concat_ws(":", F.sha2(F.encode("body", "UTF-8"), 256), F.octet_length("body").cast("string"))
    captures = captures.withColumn("digest", digest)
    parsed = parse_captures(captures)
    firsts = (
        captures.where(F.col("body").isNotNull())
        .groupBy("request_url", "digest")
        .agg(F.min(F.struct("requested_at", "capture_id")).alias("first"))
        .select("request_url", "digest", F.col("first.capture_id").alias("first_id"))
    )
    joined = parsed.join(firsts, ["request_url", "digest"], "left")
    has_items = js.is_object(F.col("doc")) & F.col("items").isNotNull()
    status = (
        F.when(F.col("http_status").isNull() | F.col("body").isNull(), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(~has_items, "malformed")
        .when(F.col("first_id") != F.col("capture_id"), "duplicate")
        .otherwise("ok")
    )
    n_items = F.when(status.isin("ok", "duplicate"), F.size("items")).cast("int")
    return joined.select("capture_id", status.alias("status"), n_items.alias("n_items"))
