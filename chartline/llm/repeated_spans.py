"""Remove passages that occur more than once anywhere in a corpus.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
at another place.  Sorting the suffixes of all texts would bring equal strings
together, but a suffix for every byte is far more data than the texts.  Two
steps leave only suffixes that can decide something:

1. Every string contains an anchor, the smallest hashed gram near its start,
   which equal strings share.  Anchors whose surroundings are unique are done,
   and so are those whose whole surroundings occur again.
2. For the rest, where a repeated passage begins or ends, each string is a
   suffix of its own.  Suffixes are range-partitioned by their leading bytes
   with sampled splitters, sorted within each partition, and compared with
   their neighbours, across partition borders too.

Ties are ordered by document, so a passage that very many documents share
spreads over as many partitions as its size asks for.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.llm.similar_sets import BYTE_VALUES, DOWN, UP, mix, only_ids
from chartline.session import cut_lineage, new_workdir, read_table

LENGTH = 200
REACH = 48  # an anchor lies within so many bytes of a string's start
GRAM = 8
PIECE = 1 << 20


class _Hashes:
    """Hashes of any stretch of a piece of text, from sums over its beginning."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * UP[: len(raw)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * DOWN[start])


def _pieces(text):
    """Offset and bytes of each piece, and the number of strings that start in it."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for offset in range(0, max(0, len(raw) - LENGTH + 1), PIECE):
        piece = raw[offset : offset + PIECE + LENGTH - 1]
        yield offset, piece, len(piece) - LENGTH + 1


def _anchors(piece: np.ndarray, count: int) -> tuple:
    """Anchor, first and last string start of every run of strings that share an anchor."""
    hashes = _Hashes(piece)
    at = np.arange(count + REACH - 1)
    low = (hashes.of(at, at + GRAM) >> np.uint64(21) << np.uint64(21)) | at.astype(np.uint64)
    for step in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-step], low[step:])
    low = np.minimum(low[:count], low[REACH - 32 : REACH - 32 + count])  # two stretches of 32 cover the reach
    anchor = (low & np.uint64((1 << 21) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    last = np.append(first[1:], count) - 1
    return hashes, anchor[first], first, last


def _anchor_rows(batches):
    """A row for each anchor: hashes of what all its strings contain and of all they cover, and where they start."""
    names = ["inner", "whole", "node", "first", "last"]
    seen = set()  # a copy repeats as a whole, so one of each text in a task is enough
    for batch in batches:
        for node, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
            if node in seen:
                continue
            seen.add(node)
            for offset, piece, count in _pieces(text):
                hashes, anchor, first, last = _anchors(piece, count)
                inner = hashes.of(anchor, anchor + (LENGTH - REACH + 1)).view(np.int64)
                whole = mix(hashes.of(first, last + LENGTH) + (anchor - first).astype(np.uint64)).view(np.int64)
                columns = [inner, whole, np.full(len(anchor), node), first + offset, last + offset]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _suffix_rows(batches):
    """A row for each string that starts in the given ranges: leading bytes, digest of all bytes, place."""
    for batch in batches:
        for node, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("node", "text", "ranges"))):
            for offset, piece, count in _pieces(text):
                hashes = _Hashes(piece)
                inside = [(r["first"] - offset, r["last"] - offset + 1) for r in ranges if offset <= r["first"] < offset + count]
                if inside:
                    start = np.concatenate([np.arange(a, b) for a, b in inside])
                    lead = np.zeros(len(start), np.uint64)
                    for i in range(8):
                        lead = lead << np.uint64(8) | piece[start + i]
                    digest = hashes.of(start, start + LENGTH).view(np.int64)
                    columns = [lead.view(np.int64), digest, np.full(len(start), node), start + offset]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lead", "digest", "node", "start"])


def _compare_neighbours(batches):
    """Mark sorted suffixes that equal the one before or after; the first and last of a partition are borders."""
    names = ["lead", "digest", "node", "start"]

    def marked(rows, border_first, border_last):
        same = (rows[0][1:] == rows[0][:-1]) & (rows[1][1:] == rows[1][:-1])
        repeated = np.append(same, False) | np.append(False, same)
        border = np.zeros(len(repeated), bool)
        border[0], border[-1] = border_first, border_last
        return rows, repeated, border

    def batch_of(rows, repeated, border, keep):
        keep = keep & (repeated | border)
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*rows, repeated, border)], [*names, "repeated", "border"])

    held, is_first = None, True  # the last row so far waits for its neighbour, with whether it equals the one before
    for batch in batches:
        rows = [batch.column(n).to_numpy() for n in names]
        if not len(rows[0]):
            continue
        joined = [np.concatenate([h, r]) for h, r in zip(held[0], rows)] if held else rows
        _, repeated, border = marked(joined, is_first, False)
        if held:
            repeated[0] |= held[1]
        keep = np.ones(len(repeated), bool)
        keep[-1] = False
        yield batch_of(joined, repeated, border, keep)
        is_first = len(repeated) == 1 and is_first
        held = ([c[-1:] for c in joined], repeated[-1])
    if held:
        yield batch_of(held[0], np.array([held[1]]), np.array([True]), np.array([True]))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Where repeated strings start: ``node`` and ranges ``first`` to ``last``, both included.

    ``texts`` has ``node``, an id of the text's content, and ``text``.  Of a
    text that is there more than once, not every range may be found.
    """
    spark = texts.sparkSession
    anchors = texts.mapInArrow(_anchor_rows, "inner long, whole long, node long, first long, last long")
    # One shuffle brings equal surroundings together; what is unique is dropped before anything is stored.
    line = Window.partitionBy("inner").orderBy("whole")
    all_kinds = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = F.lag("whole").over(line), F.lead("whole").over(line)
    folder = new_workdir(spark, "anchors")
    (
        anchors.select(
            "node",
            "first",
            "last",
            F.coalesce((before == F.col("whole")) | (after == F.col("whole")), F.lit(False)).alias("again"),
            # Where surroundings differ, one of each kind is enough to compare.
            (
                (F.first("whole").over(all_kinds) != F.last("whole").over(all_kinds)) & ~before.eqNullSafe(F.col("whole"))
            ).alias("compare"),
        )
        .where("again or compare")
        .write.parquet(folder)
    )
    anchors = spark.read.schema("node long, first long, last long, again boolean, compare boolean").parquet(folder)
    ranges = cut_lineage(anchors.where("compare").groupBy("node").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    chosen = only_ids(texts, "node", ranges.select("node")).dropDuplicates(["node"]).join(ranges, "node")
    order = ["lead", "digest", "node", "start"]
    suffixes = chosen.mapInArrow(_suffix_rows, "lead long, digest long, node long, start long")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "lead long, digest long, node long, start long, repeated boolean, border boolean"
    compared = (
        suffixes.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, schema)
    )
    # Only borders are compared again, so the others need no contents.
    contents = [F.when(F.col("border"), F.col(c)).alias(c) for c in ("lead", "digest")]
    folder = new_workdir(spark, "suffixes")
    compared.select(*contents, "node", "start", "repeated", "border").write.parquet(folder)
    compared = spark.read.schema(schema).parquet(folder)
    across = (
        compared.where("border").groupBy("lead", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("lead", "digest")
    )
    at_border = compared.where("border and not repeated").join(across, ["lead", "digest"], "left_semi")
    single = compared.where("repeated").unionByName(at_border).select("node", F.col("start").alias("first"), F.col("start").alias("last"))
    return anchors.where("again").select("node", "first", "last").unionByName(single)


def _cut(batches):
    """Remove the covered bytes of each text."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans, kept = [], []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            raw, merged = (text or "").encode("utf-8", "replace"), []
            for r in sorted(ranges or [], key=lambda r: r["first"]):
                if merged and r["first"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], r["last"] + LENGTH)
                else:
                    merged.append({"start": r["first"], "end": r["last"] + LENGTH})
            ends = [0, *(s["end"] for s in merged)]
            kept.append(b"".join(raw[a:b] for a, b in zip(ends, [*(s["start"] for s in merged), len(raw)])))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Each document without the passages that occur again, in itself or elsewhere.

    Needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``spans`` (removed byte ranges, end excluded) and ``kept``
    (the remaining bytes).  Every place of a repeated passage is removed, the
    first too.  Null texts count as empty; texts shorter than 200 bytes lose
    nothing; repeated rows and other copies of a long text are removed whole;
    an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    copies = cut_lineage(texts.groupBy("node", "n_bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and n_bytes >= 200").select("node", "n_bytes"))
    whole = copies.select("node", F.lit(0).cast("bigint").alias("first"), (F.col("n_bytes") - LENGTH).alias("last"))
    found = repeated_ranges(texts.select("node", "text")).join(copies.select("node"), "node", "left_anti")
    by_text = cut_lineage(
        found.unionByName(whole).groupBy("node").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    )
    spans_type = "array<struct<start: bigint, end: bigint>>"
    return (
        texts.join(by_text, "node", "left")
        .select("doc_id", "text", "n_bytes", "ranges")
        .mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, spans {spans_type}, kept binary")
    )


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and spans removed from every document, with a digest of what remains."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
