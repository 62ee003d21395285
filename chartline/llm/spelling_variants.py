"""Group the spelling variants of words: forms that differ by one letter from a far more frequent one.

The vocabulary of a corpus is compared with itself in sorted order.  Each word
goes down the list with one row of the edit matrix per letter, cut to the
three places that one edit can reach.  Neighbours in the list share their
first letters, so only the rows after those are computed anew; as soon as a
row has no place left within one edit, all words with the same beginning are
passed over.

Two words one edit apart have the first or the second half in common.  The list
is therefore split into short ones that share a half and a length, and Spark
spreads these over the cluster.  The lists of second halves are sorted by the
words read backwards.
"""

import math
import string
from bisect import bisect_left
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartline.session import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]"
_AFTER_ALL = chr(0x10FFFF)


def _shared_beginnings(words: list, known: int) -> list:
    """For each word of a sorted list, how many first letters it shares with the one before."""
    shared = [0] * len(words)
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        same, end = known, min(len(a), len(b))
        while same < end and a[same] == b[same]:
            same += 1
        shared[i] = same
    return shared


def near_pairs(words: list, known: int):
    """Index pairs of words one edit apart, in a sorted list of distinct words that share ``known`` first letters."""
    shared = _shared_beginnings(words, known)
    rows = [(1, 0, 1)] * (max(map(len, words), default=0) + 1)
    for i, query in enumerate(words):
        letters = query + "\0" * 4
        at, depth = i + 1, known
        while at < len(words):
            word = words[at]
            depth = min(depth, shared[at])
            # Edits from the first letters of the word to one letter fewer, as many, and one more of the query.
            fewer, equal, more = rows[depth]
            while depth < len(word) and min(fewer, equal, more) <= 1:
                letter = word[depth]
                fewer = min(fewer + (letter != letters[depth - 1]), equal + 1)
                equal = min(equal + (letter != letters[depth]), fewer + 1, more + 1)
                more = min(more + (letter != letters[depth + 1]), equal + 1)
                depth += 1
                rows[depth] = fewer, equal, more
            if min(fewer, equal, more) > 1:
                at = bisect_left(words, word[:depth] + _AFTER_ALL, at + 1)
                continue
            longer = len(query) - len(word)
            if abs(longer) <= 1 and (fewer, equal, more)[longer + 1] <= 1:
                yield i, at
            at += 1


def _half_keys(word, shortest: int):
    """Lists that a word belongs to: by the shorter length of a pair, and the half that both words share."""

    def keys(length):
        half = (length / 2).cast("int")
        first = F.struct(length.alias("size"), F.lit(False).alias("backwards"), F.left(word, half).alias("half"))
        last = F.struct(length.alias("size"), F.lit(True).alias("backwards"), F.right(word, length - half).alias("half"))
        return F.array(first, last)

    length = F.length(word)
    return F.when(length > shortest, F.concat(keys(length), keys(length - 1))).otherwise(keys(length))


def _neighbours(batches):
    """For each word of a list: how many near words it has there, and the most frequent of them."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
    for (size, backwards, half), members in groupby(rows, key=lambda r: r[:3]):
        words, counts = zip(*(r[3:] for r in members))
        found = {}
        for pair in near_pairs(words, len(half)):
            a, b = (words[i][::-1] if backwards else words[i] for i in pair)
            # Two of the longer words meet in a list of their own length, and those that share both halves by the first.
            if min(len(a), len(b)) > size or (backwards and a[: size // 2] == b[: size // 2]):
                continue
            for word, other, n in ((a, b, counts[pair[1]]), (b, a, counts[pair[0]])):
                near, best = found.get(word, (0, (0, "")))
                found[word] = near + 1, min(best, (-n, other))
        if found:
            near, best = zip(*found.values())
            numbers, forms = zip(*best)
            columns = [pa.array(found, pa.string()), pa.array(near, pa.int64()), pa.array(numbers, pa.int64()), pa.array(forms, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "near", "less", "form"])


def vocabulary(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` and ``n``: words of ``shortest`` letters or more that occur ``fewest`` times or more, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    counted = docs.select(F.explode(runs).alias("run")).groupBy(lower.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= fewest)


def _with_roots(words: DataFrame, fewest: int, times: int) -> DataFrame:
    """Add ``root``: the last form that is reached from a word by going from form to form.

    Each step leads to a word ``times`` as frequent, which bounds their number.
    Every round doubles the steps taken.
    """
    links = cut_lineage(words.where("form is not null").select("word", F.col("form").alias("root")))
    most = words.agg(F.max("n")).first()[0] or fewest
    steps = max(1, int(math.log(most / fewest, times)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word of the texts with the form that it is a variant of.

    Needs ``text``.  Words are runs of letters, ``shortest`` or longer, that
    occur ``fewest`` times or more.  Two are near when one inserted, deleted or
    replaced letter makes them equal.  The ``form`` of a word is its most
    frequent near word (ties: the first in code-point order), if that occurs
    at least ``times`` as often, else null.  Returns ``word``, ``form``,
    ``root`` (the end of the chain of forms, or the word itself), ``n``,
    ``n_near`` and ``form_n``.  Null and empty texts have no words; repeated
    rows count each; an empty table gives an empty result.
    """
    words = cut_lineage(vocabulary(docs, shortest, fewest))
    lists = words.select(F.explode(_half_keys(F.col("word"), shortest)).alias("key"), "word", "n").select(
        "key.*", F.when(F.col("key.backwards"), F.reverse("word")).otherwise(F.col("word")).alias("read"), "n"
    )
    order = ["size", "backwards", "half"]
    near = (
        lists.repartition(*order)
        .sortWithinPartitions(*order, "read")
        .mapInArrow(_neighbours, "word string, near long, less long, form string")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    )
    frequent = -F.col("best.less") >= times * F.col("n")
    described = words.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(cut_lineage(described), fewest, times).select("word", "form", "root", "n", "n_near", "form_n")
