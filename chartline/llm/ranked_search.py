"""Rank documents by their terms for a set of queries, searched through trees of shared terms.

One pass over the texts keeps of each document only the terms that some query
has.  These short vectors, most frequent terms first, are laid out as a trie:
documents that begin with the same terms share a path.  Every subtree knows
how often each term occurs in it at most and how short its shortest document
is, which bounds the score of all documents below.  A query goes depth first
into the most promising subtrees and leaves out those that cannot reach the
best documents found so far.  All scores are whole numbers, so results do not
depend on how the documents are spread over tasks.
"""

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.session import new_workdir, read_table

TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
LEAF_DOCUMENTS = 64
#: Terms of one tree at most, which bounds a task's memory; a task grows as many trees as it needs.
TREE_TERMS = 2_000_000
#: Distinct query terms that are searched in one pass over the documents.
PASS_TERMS = 100_000


def terms_of(text) -> list:
    """Terms of a text as bytes: runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def frequency_part(tf, m):
    """What a term that occurs ``tf`` times adds to a document's score, before its weight."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * m)


@dataclass
class Node:
    """A subtree: its terms, the most that each can add to a score, and its children or documents."""

    terms: np.ndarray
    tf: np.ndarray
    m: int
    first: int = 0
    last: int = 0
    children: list = field(default_factory=list)

    def join(self) -> None:
        """Lay the children's bounds side by side, to weigh them all at once."""
        self.below = np.concatenate([c.terms for c in self.children])
        self.most = np.concatenate([frequency_part(c.tf, c.m) for c in self.children])
        self.starts = np.cumsum([0] + [len(c.terms) for c in self.children[:-1]])


def _summary(terms: np.ndarray, tf: np.ndarray, m: int, first: int, last: int) -> Node:
    """A node with the highest frequency of each distinct term."""
    order = np.argsort(terms, kind="stable")
    terms, tf = terms[order], tf[order]
    starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    return Node(terms[starts], np.maximum.reduceat(tf, starts), m, first, last)


class TermTree:
    """Documents as paths of a trie, in arrays sorted by path.

    ``sizes`` is the number of terms of each document, ``terms`` and ``tf``
    are those of all documents in a row, ``m`` grows with a document's length.
    Terms are numbered by falling frequency.
    """

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray, m: np.ndarray):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((terms, owner))
        terms, tf = terms[order], tf[order]
        ends = np.cumsum(sizes)
        packed = (terms + 1).astype(">u4").tobytes()
        paths = [packed[4 * (e - s) : 4 * e] for s, e in zip(sizes.tolist(), ends.tolist())]
        shortest_first = m.tolist()
        self.documents = np.array(sorted(range(len(sizes)), key=lambda i: (paths[i], shortest_first[i])), np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes[self.documents])])
        old = np.repeat((ends - sizes)[self.documents] - self.starts[:-1], sizes[self.documents])
        old += np.arange(len(terms))
        self.terms, self.tf, self.m = terms[old], tf[old], m[self.documents]
        self.value = frequency_part(self.tf, np.repeat(self.m, sizes[self.documents]))
        self.root = self._grow(0, len(sizes), 0)

    def _leaf(self, first: int, last: int) -> Node:
        part = slice(self.starts[first], self.starts[last])
        return _summary(self.terms[part], self.tf[part], int(self.m[first:last].min()), first, last)

    def _ranges(self, first: int, last: int, depth: int) -> list:
        """Ranges of documents that share one more term; short neighbouring ones are put together."""
        at = self.starts[first:last] + depth
        ended = at >= self.starts[first + 1 : last + 1]
        column = np.where(ended, -1, self.terms[np.minimum(at, len(self.terms) - 1)])
        edges = np.append(np.flatnonzero(np.append(True, column[1:] != column[:-1])), last - first) + first
        ranges, begin = [], first
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if hi - lo > LEAF_DOCUMENTS:
                if begin < lo:
                    ranges.append((begin, lo, False))
                ranges.append((lo, hi, column[lo - first] >= 0))
                begin = hi
            elif hi - begin > LEAF_DOCUMENTS:
                ranges.append((begin, lo, False))
                begin = lo
        if begin < last:
            ranges.append((begin, last, False))
        return ranges

    def _shared(self, first: int, last: int) -> int:
        """How many leading terms all documents of a range share: those of the first and the last one."""
        a, b = (self.terms[self.starts[i] : self.starts[i + 1]] for i in (first, last - 1))
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    def _grow(self, first: int, last: int, depth: int) -> Node:
        if last - first <= LEAF_DOCUMENTS:
            return self._leaf(first, last)
        depth = max(depth, self._shared(first, last))
        children = []
        for lo, hi, deeper in self._ranges(first, last, depth):
            if deeper:
                children.append(self._grow(lo, hi, depth + 1))
            else:
                children += [self._leaf(i, min(i + LEAF_DOCUMENTS, hi)) for i in range(lo, hi, LEAF_DOCUMENTS)]
        node = _summary(
            np.concatenate([c.terms for c in children]),
            np.concatenate([c.tf for c in children]),
            min(c.m for c in children),
            first,
            last,
        )
        node.children = children
        node.join()
        return node

    def search(self, weight: np.ndarray, places: np.ndarray, most: int, floor: int) -> tuple:
        """The best documents for one query and their scores.

        ``weight`` has the query's weight of every term.  At most ``most``
        documents come back, equal scores by ``places``; none below ``floor``.
        """
        documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        floor = max(1, floor)
        open_nodes = [(np.iinfo(np.int64).max, self.root)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound < floor:
                continue
            if node.children:
                bounds = np.add.reduceat(weight[node.below] * node.most, node.starts)
                for i in np.argsort(bounds, kind="stable").tolist():
                    if bounds[i] >= floor:
                        open_nodes.append((int(bounds[i]), node.children[i]))
                continue
            lo, hi = self.starts[node.first], self.starts[node.last]
            found = np.add.reduceat(weight[self.terms[lo:hi]] * self.value[lo:hi], self.starts[node.first : node.last] - lo)
            good = np.flatnonzero(found >= floor)
            if len(good):
                documents = np.concatenate([documents, self.documents[node.first + good]])
                scores = np.concatenate([scores, found[good]])
                if len(scores) >= most:
                    best = np.lexsort((places[documents], -scores))[:most]
                    documents, scores = documents[best], scores[best]
                    floor = max(floor, int(scores[-1]))
        return documents, scores


def _restricted(numbers: dict):
    """Of each document: the number of its terms, and those in ``numbers`` with their frequency."""

    def rows(batches):
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                known = [n for n in map(numbers.get, words) if n is not None]
                found, count = np.unique(np.array(known, np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(count.astype(np.int32))
            lists = [pa.array(c, pa.list_(pa.int32())) for c in (terms, counts)]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "counts"])

    return rows


def _searched(item_ids, queries: list, ranks: np.ndarray, weights: np.ndarray, scale: tuple, most: int, tree_terms: int):
    """The best documents of each tree, for every query.  ``scale`` is the number of documents and of all terms."""

    def trees(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= tree_terms:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if size:
            yield pa.Table.from_batches(held).combine_chunks()

    def rows(batches):
        best = [np.zeros(0, np.int64)] * len(queries)
        weight = np.zeros(len(ranks), np.int64)
        for table in trees(batches):
            ids, lists, counts = (pa.concat_arrays(table.column(c).chunks) for c in ("doc_id", "terms", "counts"))
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            length = table.column("size").to_numpy().astype(np.int64)
            m = 100 - 50 + (50 * length * scale[0]) // scale[1]
            tree = TermTree(sizes, ranks[lists.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64), m)
            places = np.empty(len(ids), np.int64)
            places[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            for number, query in enumerate(queries):
                weight[ranks[query]] = weights[query]
                floor = int(best[number][0]) if len(best[number]) == most else 0
                documents, scores = tree.search(weight, places, most, floor)
                weight[ranks[query]] = 0
                best[number] = np.sort(np.concatenate([best[number], scores]))[-most:]
                if len(documents):
                    names = item_ids.take(pa.array(np.full(len(documents), number)))
                    columns = [names, ids.take(pa.array(documents)), pa.array(scores)]
                    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return rows


def _passes(items: DataFrame):
    """The queries in groups of a bounded number of terms: their ids, their terms, and a number for each term."""
    merged = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    ids, queries, numbers = [], [], {}
    for item_id, text in merged.toLocalIterator():
        ids.append(item_id)
        queries.append(np.array([numbers.setdefault(t, len(numbers)) for t in sorted(set(terms_of(text)))], np.int64))
        if len(numbers) >= PASS_TERMS:
            yield ids, queries, numbers
            ids, queries, numbers = [], [], {}
    if numbers:
        yield ids, queries, numbers


def search(docs: DataFrame, items: DataFrame, most: int = 50, tree_terms: int = TREE_TERMS) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  A term counts more the fewer documents hold it, and less in long
    documents.  Equal scores rank by ``doc_id``; documents that score 0 are
    left out.  ``tree_terms`` bounds the size of a tree.  Item rows with the same id are one item with the terms of all.
    Null and empty texts have no terms.  Documents without an id count in the
    statistics and are never returned; repeated rows are documents of their
    own.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    id_type = items.select("item_id").limit(0).toArrow().schema.types[0]
    found = spark.createDataFrame([], f"item_id {item_type}, doc_id {doc_type}, score long")
    for ids, queries, numbers in _passes(items):
        folder = new_workdir(spark, "restricted-terms")
        schema = f"doc_id {doc_type}, size long, terms array<int>, counts array<int>"
        docs.select("doc_id", "text").mapInArrow(_restricted(numbers), schema).write.parquet(folder)
        stored = spark.read.schema(schema).parquet(folder)
        documents, total = stored.where("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
        df = np.zeros(len(numbers), np.int64)
        for term, count in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = count
        ranks = np.empty(len(df), np.int64)
        ranks[np.argsort(-df, kind="stable")] = np.arange(len(df))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        task = _searched(pa.array(ids, id_type), queries, ranks, weights, (documents, total), most, tree_terms)
        usable = stored.where("doc_id is not null and size(terms) > 0")
        found = found.unionByName(usable.mapInArrow(task, found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item, to find benchmark texts in a corpus."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
