"""Find passages that repeat, exactly or nearly, across documents.

Texts are cut into paragraphs at places that depend only on the words around
them, about every fifteen words, so a passage is cut the same way wherever it
stands, also in the middle of a longer paragraph.  MinHash bands bring similar
paragraphs together; their exact Jaccard similarity on five-word shingles
decides, and linked paragraphs form components.  Of each component one
occurrence stays.  Only runs of repeated paragraphs of some length count:
common phrases and notices stay.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.llm.similar_sets import SHINGLE_WORDS, link_similar, mix, only_ids, shingle_hashes, word_hashes
from chartline.session import cut_lineage, new_workdir, read_table

PERCENT = 75
NEAR = 7  # a cut is the smallest hash among so many words on either side
# Five bands of two hashes find 98 % of the pairs at the threshold and 99.9 % at 0.87.
BANDS, ROWS = 5, 2
MIN_WORDS = 25
GROUP_CHARACTERS = 2**17
OWNER_BITS = 22  # of a number that sorts elements by their paragraph

_SEEDS = np.random.default_rng(20240303).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)


def _lowest_near(words: np.ndarray) -> np.ndarray:
    """The smallest of every ``2 * NEAR + 1`` neighbouring hashes."""
    width, size = 2 * NEAR + 1, 1
    while 2 * size <= width:
        words, size = np.minimum(words[:-size], words[size:]), 2 * size
    return np.minimum(words[: len(words) - width + size], words[width - size :])


def cut_paragraphs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where paragraphs start, among the hashed words of texts of ``sizes`` words that follow each other."""
    cut = np.zeros(len(words), bool)
    if len(words) > 2 * NEAR:
        cut[NEAR:-NEAR] = words[NEAR:-NEAR] == _lowest_near(words)
    ends = np.cumsum(sizes)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    cut &= (place >= NEAR) & (place < np.repeat(sizes, sizes) - NEAR)
    cut[(ends - sizes)[sizes > 0]] = True
    return np.flatnonzero(cut)


def _shingles(words: np.ndarray, sizes: np.ndarray) -> tuple:
    """The shingle sets of paragraphs of ``sizes`` words that follow each other, and the size of each set."""
    ends = np.cumsum(sizes)
    elements = shingle_hashes(words, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(elements)) + SHINGLE_WORDS <= ends[owner[: len(elements)]]
    elements, owner = [elements[inside]], [owner[: len(inside)][inside]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == size)
        if len(short):
            elements.append(shingle_hashes(words, size)[ends[short] - size])
            owner.append(short)
    elements, owner = np.concatenate(elements), np.concatenate(owner)
    if len(sizes) < 2**OWNER_BITS:
        # One number sorts by paragraph, then by the upper bits of the element.
        order = np.argsort(owner.astype(np.uint64) << np.uint64(64 - OWNER_BITS) | elements >> np.uint64(OWNER_BITS))
    else:
        order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    first = np.append(True, (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1]))[: len(elements)]
    return elements[first], np.bincount(owner[first], minlength=len(sizes))


def _paragraphs(batches):
    """For groups of texts: their rows, then text, place, start, words, id and set size of each paragraph, and all sets."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        lengths = np.cumsum([len(t or "") for t in texts])
        first = 0
        while first < len(texts):
            # Texts are hashed many at a time, which costs far less than a step for each paragraph.
            before = lengths[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(lengths, before + GROUP_CHARACTERS, "right")))
            hashed = [word_hashes(t) for t in texts[first:last]]
            words, counts = np.concatenate(hashed), np.array([len(h) for h in hashed])
            if len(words):
                starts = cut_paragraphs(words, counts)
                sizes = np.diff(starts, append=len(words))
                elements, members = _shingles(words, sizes)
                sets = np.cumsum(members) - members
                nodes = mix(np.add.reduceat(elements, sets) + members.astype(np.uint64)).view(np.int64)
                text = np.repeat(np.arange(len(counts)), counts)[starts]
                start = starts - (np.cumsum(counts) - counts)[text]
                place = np.arange(len(starts)) - np.searchsorted(text, text)
                yield batch.slice(first, last - first), (text, place, start, sizes, nodes), elements, sets
            first = last


def _places(batches):
    for rows, (text, *columns), _, _ in _paragraphs(batches):
        ids = rows.column("doc_id").take(pa.array(text))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "place", "start", "words", "node"])


def _bands(batches):
    for _, (*_, nodes), elements, sets in _paragraphs(batches):
        low = [np.minimum.reduceat(mix(elements ^ seed), sets) for seed in _SEEDS]
        keys = [mix(low[b * ROWS] * np.uint64(31) + low[b * ROWS + 1] + np.uint64(b)).view(np.int64) for b in range(BANDS)]
        # Equal paragraphs of a group need their keys only once.
        once = np.unique(nodes, return_index=True)[1]
        columns = [np.tile(nodes[once], BANDS), np.concatenate([k[once] for k in keys])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "key"])


def _elements(batches):
    for _, (*_, nodes), elements, sets in _paragraphs(batches):
        ends = np.append(sets, len(elements)).astype(np.int32) * elements.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(sets), [None, pa.py_buffer(ends), pa.py_buffer(elements)])
        yield pa.RecordBatch.from_arrays([pa.array(nodes), packed], ["node", "elements"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages in runs of repeated paragraphs of ``min_words`` words or more.

    Needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``start`` (its first
    word, counted from 0), ``words`` (that repeat), ``component_id`` (the smallest
    ``doc_id`` that has part of the passage) and ``removed`` (false where the
    passage is the one occurrence that stays; a run that has both is reported in
    parts, so that one copy of every paragraph stays).  Documents without repeated
    passages have no rows.  Null and empty texts have no paragraphs.  Rows with
    the same id are copies of each other and are reported once; rows without
    an id count as occurrences but are not reported.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    line = Window.partitionBy("key").orderBy("node")
    folder = new_workdir(docs.sparkSession, "paragraph-bands")
    (
        texts.select("text").mapInArrow(_bands, "node long, key long")
        .select("*", F.lag("node").over(line).alias("before"), F.lead("node").over(line).alias("after"))
        .where("before != node or after != node")
        .select("node", "key", F.lit(1).alias("need"))
        .distinct()
        .write.parquet(folder)
    )
    keys = docs.sparkSession.read.schema("node long, key long, need int").parquet(folder)
    candidates = cut_lineage(keys.select("node").distinct())
    sets = cut_lineage(only_ids(texts.mapInArrow(_elements, "node long, elements binary"), "node", candidates).dropDuplicates(["node"]))
    near = link_similar(keys, sets, PERCENT)

    placed = texts.mapInArrow(_places, f"doc_id {id_type}, place long, start long, words long, node long")
    counts = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    grouped = near.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("component"))).where("size > 1")
    again = cut_lineage(
        counts.where("n > 1").select("node").join(grouped.select("node", "component"), "node", "full_outer")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    found = cut_lineage(only_ids(placed, "node", again.select("node")).join(again, "node"))
    first = found.groupBy("component").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "place"))).alias("first"))
    marked = (
        found.where("doc_id is not null")
        .join(first, "component")
        .select("doc_id", "place", "start", "words", F.col("first.doc_id").alias("owner"), (F.struct("doc_id", "place") != F.col("first")).alias("later"))
        .distinct()
    )
    order = Window.partitionBy("doc_id").orderBy("place")
    # A single paragraph that was changed does not end a run.
    starts = F.coalesce(F.col("place") - F.lag("place").over(order) > 2, F.lit(True)).cast("int")
    runs = marked.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    # Within a run, paragraphs that stay and paragraphs that go are reported apart.
    turns = F.coalesce(F.col("later") != F.lag("later").over(order), F.lit(True)).cast("int")
    long = F.sum("words").over(Window.partitionBy("doc_id", "run")) >= min_words
    parts = runs.withColumns({"turns": turns, "long": long}).withColumn("part", F.sum("turns").over(order)).where("long")
    return parts.groupBy("doc_id", "run", "part").agg(
        F.min("start").alias("start"),
        F.sum("words").alias("words"),
        F.min("owner").alias("component_id"),
        F.max("later").alias("removed"),
    ).select("doc_id", "start", "words", "component_id", "removed")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
