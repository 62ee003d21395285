"""Score the quality of documents with gradient-boosted trees over text statistics.

Each document becomes a row of numbers: which kinds of characters it has, how
long its words and lines are, and how often words, phrases and lines repeat.
Trees are grown on histograms of these numbers, each one correcting what the
earlier ones got wrong on labelled documents.  They are stored as flat arrays
of equal depth, so that a batch of documents goes through all trees at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.llm.compression_toxicity import held_out
from chartline.llm.similar_sets import mix, word_hashes
from chartline.session import read_table

BINS = 64
DECISION = 0.5

#: Kinds of bytes that are counted apart, in the order of the features.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-", b"!?"]
OTHER, WIDE, CONTROL = len(KINDS), len(KINDS) + 1, len(KINDS) + 2
_KIND = np.full(256, OTHER, np.uint8)
_KIND[128:] = WIDE
_KIND[:32] = CONTROL
for _number, _members in enumerate(KINDS):
    _KIND[np.frombuffer(_members, np.uint8)] = _number


def _repeated(values: np.ndarray) -> float:
    """Share of values that are repeats of another one."""
    return 1.0 - len(np.unique(values)) / len(values) if len(values) else 0.0


def text_statistics(text) -> np.ndarray:
    """The numbers that describe one text; all zero for a missing or empty one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=CONTROL + 1) / max(1, len(raw))
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return np.concatenate([kinds, np.zeros(9)])
    counts = np.unique(words, return_counts=True)[1]
    lines = text.split("\n")
    windows = mix(words[:-2] + words[1:-1] * np.uint64(3) + words[2:] * np.uint64(5)) if n > 2 else words[:0]
    others = [
        np.log1p(n),
        len(raw) / n,
        len(counts) / n,
        len(counts) / np.sqrt(n),
        counts.max() / n,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        _repeated(windows),
        n / len(lines),
        1.0 - len(set(lines)) / len(lines),
    ]
    return np.concatenate([kinds, others])


@dataclass(frozen=True)
class QualityModel:
    """Trees of one depth: a feature and a limit for each inner node, a value for each leaf."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        trees = np.arange(len(self.value))
        inner = self.feature.shape[1]
        at = np.zeros((len(rows), len(trees)), np.int64)
        row = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            at = 2 * at + 1 + (rows[row, self.feature[trees, at]] > self.limit[trees, at])
        return 1.0 / (1.0 + np.exp(-self.base - self.value[trees, at - inner].sum(axis=1)))


def _best_splits(gradient: np.ndarray, weight: np.ndarray, smallest: float, damping: float) -> tuple:
    """For each node the best feature and bin, and its gain, from histograms [node, feature, bin]."""
    left_g, left_w = gradient.cumsum(axis=2), weight.cumsum(axis=2)
    all_g, all_w = left_g[:, :1, -1:], left_w[:, :1, -1:]
    right_g, right_w = all_g - left_g, all_w - left_w
    gain = left_g**2 / (left_w + damping) + right_g**2 / (right_w + damping) - all_g**2 / (all_w + damping)
    gain = np.where((left_w >= smallest) & (right_w >= smallest), gain, 0.0).reshape(len(gradient), -1)
    best = gain.argmax(axis=1)
    return best // gradient.shape[2], best % gradient.shape[2], gain[np.arange(len(best)), best]


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15) -> QualityModel:
    """Grow trees on rows of statistics with labels 0 and 1.

    Without rows every score is 0.5; with labels of one kind all scores agree.
    """
    n, inner = len(rows), 2**depth - 1
    share = (labels.sum() + 1.0) / (n + 2.0)
    base = float(np.log(share / (1.0 - share)))
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if n == 0:
        return QualityModel(base, feature, limit, value)
    width = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(width)]
    bins = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(width)], axis=1)
    cells = bins + np.arange(width) * BINS
    total = np.full(n, base)
    for tree in range(trees):
        chance = 1.0 / (1.0 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1.0 - chance)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            first = nodes - 1
            where = (cells + ((at - first) * width * BINS)[:, None]).ravel()
            sums = [
                np.bincount(where, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS)
                for v in (gradient, weight)
            ]
            best, cut, gain = _best_splits(*sums, smallest=1.0, damping=1.0)
            for node in np.flatnonzero(gain > 1e-9):
                feature[tree, first + node] = best[node]
                limit[tree, first + node] = edges[best[node]][cut[node]]
            at = 2 * at + 1 + (rows[np.arange(n), feature[tree, at]] > limit[tree, at])
        leaf = at - inner
        value[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1.0)
        total += value[tree][leaf]
    return QualityModel(base, feature, limit, value)


def _statistics(batches):
    for batch in batches:
        rows = [text_statistics(t).tolist() for t in batch.column("text").to_pylist()]
        columns = [pa.array(rows, pa.list_(pa.float64())), batch.column("quality")]
        yield pa.RecordBatch.from_arrays(columns, ["numbers", "quality"])


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit a model to labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows where either is null are
    ignored.  At most ``max_rows`` labelled documents are used, chosen by a
    hash of their id; only their statistics reach the driver.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    sample = found.mapInArrow(_statistics, "numbers array<double>, quality int").toPandas()
    if sample.empty:
        return train(np.zeros((0, 1)), np.zeros(0))
    rows, quality = np.stack(sample["numbers"].to_numpy()), sample["quality"].to_numpy(float)
    # Rows arrive in any order; a fixed one makes reruns agree to the last digit.
    order = np.lexsort(np.column_stack([rows, quality]).T)
    return train(rows[order], quality[order])


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better quality) of every document.

    Null and empty texts are scored like any other, by statistics that are all
    zero.  Repeated rows are scored each; an empty table gives an empty result.
    """

    def scored(batches):
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([text_statistics(t) for t in batch.column("text").to_pylist()])
                columns = [batch.column("doc_id"), pa.array(model.score(rows))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document, from labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return score_documents(docs, train_on_labels(docs, labels)).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
    )
