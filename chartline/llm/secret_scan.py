"""Find secrets in texts: key patterns, and credential values that are hard to guess.

Three patterns mark secrets by their form: values assigned to credential
names, cloud access keys and long hexadecimal strings.  Beyond these, text
that introduces a credential ("passphrase is ...", "pwd: ...") is followed by
a value that may be a secret or an ordinary word.  The least number of guesses
that an informed attacker needs tells them apart: dynamic programming splits
the value into words, dates, repeats, keyboard walks and brute-force spans at
the lowest total cost, and values above a limit are secrets.
"""

import itertools
import math
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.session import read_table

KINDS = ("assign", "access", "hex", "guess")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
MASK = "[secret]"

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CREDENTIAL = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)|pwd|secret|credentials?|token|api[_ -]?key)["']?"""
    r"""(?:\x20*(?:[:=]|->)\x20*|\x20(?ai:is|was)\x20)["']?([^\x20\x09-\x0D"']+)"""
)

#: Words that people choose as passwords, most frequent first; the rank is the number of guesses.
COMMON_WORDS = (
    "password qwerty admin welcome monkey dragon letmein football baseball master sunshine princess shadow "
    "login secret changeme default test guest root user hello love summer winter spring autumn hunter"
).split()
WORD_RANK = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
#: Keys that lie side by side, and the two orders that people type out.
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
#: Each key's places in the walks of either direction.
PLACES = {}
for _row in WALKS:
    for _keys in (_row, _row[::-1]):
        for _at, _key in enumerate(_keys):
            PLACES.setdefault(_key, []).append((_keys, _at))
#: Digits and signs that stand for letters.
LOOKALIKES = str.maketrans("013457@$", "oleastas")
UNLISTED_WORD = 5.0  # log10 of the words in a large dictionary
DATE = re.compile(r"(?:(?:19|20)\d\d([-./]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-./]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d)")
YEAR = re.compile(r"(?:19|20)\d\d")
LONGEST_REPEATED = 4
JOINERS = "-_.:/,+@#="  # the signs that people put between words, tried first
#: Numbers, also written with separators; each digit is guessed as a digit.
NUMBER = re.compile(r"[0-9]+(?:[-.,:/][0-9]+)+|[0-9]{2,}")
#: Words in usual case, also two joined by a capital (GitHub) or with a short part before or after (e-mail, sign-in).
WORD = re.compile(
    r"(?:[^\W\d_]{1,2}[-/])?"
    r"(?:(?:[A-Z][^\W\d_A-Z]{2,}|[^\W\d_A-Z]{3,})(?:[A-Z][^\W\d_A-Z]{2,})?|[A-Z]{3,})"
    r"(?:[-/][^\W\d_]{1,2}(?![^\W\d_]))?"
)
CONSONANTS = re.compile(r"[bcdfghjklmnpqrstvwxz]{6,}", re.I)


def character_cost(value: str) -> float:
    """log10 of the characters to try at each place, given the classes that ``value`` uses."""
    digits = any(c.isdigit() for c in value)
    signs = any(not c.isalnum() for c in value)
    upper = any(c.isupper() for c in value)
    other = any(c.isalpha() and not c.isupper() for c in value)
    return math.log10(max(10, 10 * digits + 33 * signs + 26 * upper + 26 * other))


def number_ends(value: str) -> dict:
    """For each digit from which a number goes on, the number's end and the digits up to there."""
    ends = {}
    for m in NUMBER.finditer(value):
        digits = 0
        for i in range(m.end() - 1, m.start() - 1, -1):
            if value[i] in "0123456789":
                digits += 1
                if digits > 1:
                    ends[i] = m.end(), float(digits)
    return ends


def repeat_ends(value: str) -> dict:
    """For each place where up to four characters stand three times or more in a row: their number and the end."""
    ends = {}
    for size in range(LONGEST_REPEATED, 0, -1):  # the shortest is kept
        same = 0  # characters from here on that equal the one ``size`` places later
        for i in range(len(value) - size - 1, -1, -1):
            same = same + 1 if value[i] == value[i + size] else 0
            if same >= 2 * size:
                ends[i] = size, i + size * (1 + same // size)
    return ends


def guess_cost(value: str) -> float:
    """log10 of the guesses needed for ``value``, split at the lowest total cost."""
    low = value.lower()
    plain = low.translate(LOOKALIKES)
    n = len(value)
    each = character_cost(value)
    best = [0.0] + [math.inf] * n
    word_ends = {m.start(): m.end() for m in WORD.finditer(value) if not CONSONANTS.search(m[0])}
    numbers, repeats = number_ends(value), repeat_ends(value)
    for i in range(n):
        here = best[i]
        reach = [(i + 1, 1.0 if value[i] in JOINERS else each)]  # brute force
        for size in range(3, 10):
            rank = WORD_RANK.get(low[i : i + size]) or 2 * WORD_RANK.get(plain[i : i + size], 0)
            if rank:
                reach.append((i + size, math.log10(rank + 1)))
        if i in word_ends:
            reach.append((word_ends[i], UNLISTED_WORD))
        if m := DATE.match(value, i):
            reach.append((m.end(), 4.6))  # days in a century
        if m := YEAR.match(value, i):
            reach.append((m.end(), 2.0))
        if i in numbers:
            reach.append(numbers[i])
        if i in repeats:
            size, end = repeats[i]
            reach.append((end, each * size + math.log10((end - i) / size)))
        for keys, at in PLACES.get(low[i], ()):
            size = 1
            while i + size < n and at + size < len(keys) and keys[at + size] == low[i + size]:
                size += 1
            if size >= 4:
                reach.append((i + size, math.log10(2 * len(WALKS) * len(keys))))
        for end, cost in reach:
            if end <= n:
                best[end] = min(best[end], here + cost)
    return best[n]


def secret_spans(text: str, min_cost: float) -> list:
    """(start, kind number, end) of every secret, in order; offsets count code points."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans.sort()
    starts, reach = [a for a, _, _ in spans], list(itertools.accumulate((b for _, _, b in spans), max))
    for m in CREDENTIAL.finditer(text):
        start, value = m.start(1), m[1].rstrip(".,;:!?)")
        end = start + len(value)
        before = bisect_right(starts, start)
        known = before and reach[before - 1] >= end
        if len(value) >= 6 and not known and guess_cost(value) >= min_cost:
            spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame, min_cost: float = 9.0) -> DataFrame:
    """Secrets of each document: ``doc_id`` and ``spans`` (kind, start, end).

    Needs ``doc_id`` and ``text``.  Offsets count code points, the end is
    exclusive, and spans are ordered by start, then kind.  Null and empty
    texts have none; repeated rows are scanned each; an empty table gives an
    empty result.  ``min_cost`` is log10 of the guesses from which a
    credential's value counts as a secret.
    """

    def scan(batches):
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text or "", min_cost)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, spans {SPANS_TYPE}")


def mask_secrets(docs: DataFrame, min_cost: float = 9.0) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; columns stay as they are.

    Overlapping secrets are replaced as one.  A null text stays null.
    ``n_chars``, where present, is brought up to date.
    """

    @F.pandas_udf("string")
    def masked(texts):
        import pandas as pd

        return pd.Series([_mask(t, min_cost) if isinstance(t, str) else None for t in texts], dtype=object)

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _mask(text: str, min_cost: float) -> str:
    parts, done = [], 0
    for start, _, end in secret_spans(text, min_cost):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _listed(spans):
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
