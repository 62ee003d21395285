"""Exact Jaccard join of documents on their five-word shingles.

Two sets that share 75 % of their union differ in a bounded number of
elements.  The universe of shingles is cut into more segments than that bound,
so two similar sets agree on at least one whole segment: pairs are looked for
only among documents with an equal segment, and then verified exactly.

The number of segments follows the size band of the sets, as the bound does.
What costs least is chosen by band: the smallest sets are one segment and are
matched with one shingle deleted, small ones have a segment for each element,
and larger ones share segments of a few elements.  A set with more unmatched
segments than the bound allows has no partner at all, which removes nearly all
documents that only have common phrases in common.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.llm.similar_sets import link_similar, mix, only_ids, shingles, word_hashes
from chartline.session import cut_lineage, new_workdir, read_table

PERCENT = 75
WHOLE_SETS = 5  # up to this size, similar sets differ in one element at most
OUTPUT_DOCUMENTS = 500
SINGLE_ELEMENTS = 64  # below this size, every element is a segment


def _signatures(elements: np.ndarray, level: int) -> np.ndarray:
    """Segment keys of a set at one size band: level 0 for whole sets, then one for each doubling."""
    tag = mix(np.array([level + 1], np.uint64))
    if level == 0:
        whole = elements.sum(dtype=np.uint64)
        return np.unique(mix(np.append(whole - elements, whole) + tag))
    low = 2 ** (level + 1)
    if low < SINGLE_ELEMENTS:
        return mix(elements + tag)
    segments = int(low * (0.8 if low >= 512 else 1.0))
    # The upper half of a hash, scaled to the number of segments; short numbers sort faster.
    part = (mix(elements ^ tag) >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    part = part.astype(np.uint16 if segments < 2**16 else np.uint32)
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return mix(np.add.reduceat(elements[order], first) + tag + part[first].astype(np.uint64))


def _levels(size: int) -> list:
    """Size bands in which a set can meet a partner: its own and, near the lower edge, the one below."""
    if size <= WHOLE_SETS:
        return [0]
    level = max(1, size.bit_length() - 2)
    lowest = WHOLE_SETS + 1 if level == 1 else 2 ** (level + 1)
    return [level, level - 1] if PERCENT * size <= 100 * (lowest - 1) else [level]


def keys_and_need(elements: np.ndarray) -> list:
    """For each band: the segment keys and how many of them a similar set must share at least."""
    out = []
    for level in _levels(len(elements)):
        keys = _signatures(elements, level)
        # |difference| <= (1 - t) / (1 + t) * (size + size / t) for the largest partner.
        differ = len(elements) * (100 - PERCENT) // PERCENT
        out.append((keys, 1 if level == 0 else max(1, len(keys) - differ)))
    return out


def set_id(elements: np.ndarray) -> int:
    """Signed 64-bit id of a set, the same for equal sets."""
    return int(mix(elements.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _rows(batches):
    """A row for each document, under a key of its own and with need -1, and one for each key of its set."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 40
    seen = set()  # copies within one task need no keys of their own
    # A document has up to two keys for every word, so few documents make an output batch.
    for batch in (b.slice(i, OUTPUT_DOCUMENTS) for b in batches for i in range(0, b.num_rows, OUTPUT_DOCUMENTS)):
        sets = [shingles(word_hashes(t)) for t in batch.column("text").to_pylist()]
        size = len(sets)
        nodes, keys = [np.array([set_id(s) for s in sets], np.int64)], [np.arange(number, number + size)]
        needs = [np.full(size, -1, np.int32)]
        number += size
        for elements, node in zip(sets, nodes[0].tolist()):
            if len(elements) and node not in seen:
                seen.add(node)
                for found, need in keys_and_need(elements):
                    keys.append(found.view(np.int64))
                    nodes.append(np.full(len(found), node))
                    needs.append(np.full(len(found), need, np.int32))
        nodes, needs, keys = (pa.array(np.concatenate(c)) for c in (nodes, needs, keys))
        rest = len(nodes) - size
        doc_ids = pa.concat_arrays([batch.column("doc_id"), pa.nulls(rest, batch.schema.field("doc_id").type)])
        counts = pa.concat_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.nulls(rest, pa.int64())])
        yield pa.RecordBatch.from_arrays([doc_ids, counts, nodes, needs, keys], ["doc_id", "n_shingles", "node", "need", "key"])


def _packed_sets(batches):
    for batch in batches:
        packed = [shingles(word_hashes(t)).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "elements"])


def join_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  A text of fewer than five words is one shingle; a null or empty
    text, or one of white space, has none and is linked with nothing.  Rows
    without an id are grouped with exact copies only.  Repeated rows are
    returned each; an empty table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {id_type}, n_shingles long, node long, need int, key long"
    line = Window.partitionBy("key").orderBy("node")
    folder = new_workdir(docs.sparkSession, "shared-segments")
    (
        texts.mapInArrow(_rows, schema)
        .select("*", F.lag("node").over(line).alias("before"), F.lead("node").over(line).alias("after"))
        .where("need < 0 or before != node or after != node")
        .drop("before", "after")
        .distinct()
        .write.parquet(folder)
    )
    stored = docs.sparkSession.read.schema(schema).parquet(folder)
    described = stored.where("need < 0").select("doc_id", "n_shingles", "node")
    shared = stored.where("need >= 0").select("node", "need", "key")
    # Keys of one band of a set share their need; a set whose unmatched segments exceed the bound drops out.
    found = F.count(F.lit(1)).over(Window.partitionBy("node", "need"))
    keys = cut_lineage(shared.withColumn("found", found).where("found >= need").drop("found"))

    one_each = (
        only_ids(described, "node", keys.select("node").distinct()).groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    )
    members = cut_lineage(one_each.where("doc_id is not null"))
    chosen = only_ids(texts, "doc_id", members.select("doc_id"))
    sets = cut_lineage(
        chosen.join(members, "doc_id").select("node", "text").mapInArrow(_packed_sets, "node long, elements binary").dropDuplicates(["node"])
    )
    components = link_similar(keys, sets, PERCENT)
    placed = described.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return join_documents(read_table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Columns stay as they are.  Documents without words or without an id all
    stay, and so do rows that repeat the id that stays.
    """
    dropped = join_documents(docs).where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
