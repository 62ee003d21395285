"""Classify toxic documents by how well their words compress with two dictionaries.

Two zstandard dictionaries are built from labelled documents: one of wording
typical of toxic documents, the other of ordinary wording that begins alike.
Every window of a document, a word in a fixed frame, is compressed with both.
A window that comes out shorter with the toxic dictionary shares its wording
with toxic documents, inflected forms included.  The largest saving in a
document decides, against a threshold calibrated on the labelled documents.

The frame makes single words comparable: zstandard stores a window of a few
bytes as it is, whatever the dictionary.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.session import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Bytes that stand before each word, in windows and in the dictionaries.
FRAME = bytes(range(1, 33))
LEVEL = 6
MOST_FORMS = 200
REMEMBERED_WORDS = 300_000
DECISION = 0.7


def word_set(text) -> set:
    """Distinct lower-case words of a text; none for a missing one."""
    return set(WORDS.findall(text.lower())) if isinstance(text, str) else set()


def _framed(forms: list) -> bytes:
    """Each form after the frame, its bytes shifted by their place so that only common beginnings match."""
    shifted = (bytes((b + 41 * i) % 256 for i, b in enumerate(f.encode("utf-8", "replace"))) for f in forms)
    return b"".join(FRAME + f for f in shifted)


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of both dictionaries and the saved bytes from which a document turns toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float

    def savings(self):
        """A function from a word to the bytes that its window saves, for use within one task."""
        toxic, ordinary = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.toxic, self.ordinary)
        )
        known = {}

        def saving(word: str) -> float:
            if word not in known:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                window = _framed([f" {word} "])
                known[word] = len(ordinary.compress(window)) - len(toxic.compress(window))
            return known[word]

        return saving

    def score(self, saving: float) -> float:
        """Probability-like score; 0.7 exactly at the threshold."""
        return 1.0 / (1.0 + (1.0 / DECISION - 1.0) * math.exp(-12.0 * (saving - self.threshold)))


def without_copies(documents: list, common: set) -> list:
    """The word sets that share no two of their three sampled rare words with an earlier one.

    Copies of one document would otherwise make all its rare words look
    typical.
    """
    seen, kept = set(), []
    for words in documents:
        sample = combinations(sorted((zlib.crc32(w.encode("utf-8", "replace")), w) for w in words - common)[:3], 2)
        sample = set(sample)
        if seen.isdisjoint(sample):
            kept.append(words)
        seen.update(sample)
    return kept


def _forms(words: set) -> set:
    """The words between spaces, and their beginnings of four letters or more, which inflected forms share."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(4, min(len(w), 10))}


def typical_forms(toxic: list, ordinary: list) -> list:
    """Words and beginnings of words that set toxic documents apart.

    Both arguments are lists of word sets.  A form counts when the
    likelihood-ratio test of its document frequencies is significant among all
    forms at once; of forms that begin alike only the most telling one stays.
    """
    inside = Counter(f for words in toxic for f in _forms(words))
    counts = Counter(f for words in ordinary for f in _forms(words))
    m, n = len(toxic), len(ordinary)
    limit = 2.0 * math.log(len(inside.keys() | counts.keys()) + 1) + 6.0
    found = []
    for form, a in inside.items():
        b = counts[form]
        if a * n > 20 * b * m:  # at least twenty times as common
            p = (a + b) / (m + n)
            ratio = 2.0 * (a * math.log(a / m / p) + (b * math.log(b / n / p) if b else 0.0))
            if ratio >= limit:
                found.append((ratio, len(form), form))
    chosen = []
    for _, _, form in sorted(found, reverse=True):
        if not any(form.startswith(c.rstrip()) or c.startswith(form.rstrip()) for c in chosen):
            chosen.append(form)
    return chosen[:MOST_FORMS]


def ordinary_beginning(form: str, counts: Counter, documents: int) -> str:
    """The longest beginning of a form that one in 500 ordinary documents has too."""
    end = len(form)
    while end > 1 and 500 * sum(n for w, n in counts.items() if f" {w} ".startswith(form[:end])) < documents:
        end -= 1
    return form[:end]


def train(toxic: list, ordinary: list) -> ToxicityModel:
    """Fit a model to two lists of word sets.

    With too few toxic documents to single out any word, no document is toxic.
    """
    counts = Counter(w for s in ordinary for w in s)
    frequent = {w for w, n in counts.items() if 100 * n > len(ordinary)}
    forms = typical_forms(without_copies(toxic, frequent), ordinary)
    own, other = _framed(forms), _framed([ordinary_beginning(f, counts, len(ordinary)) for f in forms])
    if not forms:
        return ToxicityModel(b"", b"", math.inf)
    saving = ToxicityModel(own, other, 0.0).savings()
    high = [max(map(saving, s), default=0.0) for s in toxic]
    low = [max(map(saving, s), default=0.0) for s in ordinary]

    def worth(cut):
        """Share of toxic documents caught; a wrongly rejected one weighs five times as much."""
        caught, wrong = sum(x >= cut for x in high), sum(x >= cut for x in low)
        return caught / len(high) - 5.0 * wrong / max(1, len(low))

    return ToxicityModel(own, other, max(set(high), key=lambda cut: (worth(cut), cut)) - 0.5)


def train_on_labels(docs: DataFrame, labels: DataFrame, max_per_label: int = 1500) -> ToxicityModel:
    """Fit a model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  At most ``max_per_label``
    documents of each label are used, chosen by a hash of their id; their
    distinct words are what reaches the driver.
    """
    words = {}
    for label in (1, 0):
        ids = (
            labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull())
            .select("doc_id")
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_per_label)
        )
        chosen = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
        found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORDS.pattern), F.lit(0)))
        words[label] = [set(r["words"] or ()) for r in chosen.select(found.alias("words")).collect()]
    return train(words[1], words[0])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document.

    Null and empty texts save nothing and score low; repeated rows are scored
    each; an empty table gives an empty result.
    """

    def scored(batches):
        saving = model.savings()
        for batch in batches:
            scores = [
                model.score(max(map(saving, word_set(text)), default=0.0))
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def held_out(doc_id="doc_id"):
    """Whether a document's labels are kept from training: one document in three."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, from labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_on_labels(docs, training_labels(spark, data_dir))
    return score_documents(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= DECISION).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their columns as they are.

    Rows without a ``doc_id`` are judged by their text like any other.
    """
    model = train_on_labels(docs, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        saving = model.savings()
        for texts in batches:
            yield texts.map(lambda t: model.score(max(map(saving, word_set(t)), default=0.0)))

    return docs.where(score("text") < DECISION)
