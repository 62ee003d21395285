import functools
import hashlib
import math
import random
import re
import time

import pytest

from chartline.llm import secret_scan
from chartline.llm.secret_scan import _mask, document_secrets, find_secrets, guess_cost, mask_secrets, secret_spans
from tests.conftest import data_dir


def pattern_spans(text):
    """The three patterns, written plainly: every match is found first, then short ones are dropped."""
    name = "|".join(
        "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey")
    )
    assign = re.finditer(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    spans = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_patterns_over_all_documents(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    out = document_secrets(spark, data_dir("sf0.01")).collect()
    assert len(out) == len(texts)
    for r in out:
        expected = pattern_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("guess")) == expected
    assert sum(r.n_assign + r.n_access + r.n_hex for r in out) > 0


def test_guess_cost_orders_values():
    easy = ["password", "P@ssword1", "qwertyuiop", "aaaaaaaaaa", "1999-12-31", "abcabcabc", "required", "summer2024"]
    hard = ["xK9#vQ2!mZ7p", "7hG-2kQp-99zX", "Vr5tq8Wz1Lc"]  # made up for this test
    assert max(map(guess_cost, easy)) < 9 <= min(map(guess_cost, hard))


def least_cost(value):
    """The cost of the cheapest split, trying every one that the rules allow at each place."""
    low, each = value.lower(), secret_scan.character_cost(value)
    plain, n = low.translate(secret_scan.LOOKALIKES), len(value)
    words = {m.start(): m.end() for m in secret_scan.WORD.finditer(value) if not secret_scan.CONSONANTS.search(m[0])}

    @functools.cache
    def rest(i):
        if i == n:
            return 0.0
        costs = [(1.0 if value[i] in secret_scan.JOINERS else each) + rest(i + 1)]
        for end in range(i + 3, n + 1):
            rank = secret_scan.WORD_RANK.get(low[i:end]) or 2 * secret_scan.WORD_RANK.get(plain[i:end], 0)
            costs += [math.log10(rank + 1) + rest(end)] if rank else []
            for row in secret_scan.WALKS:
                if end - i >= 4 and (low[i:end] in row or low[i:end] in row[::-1]):
                    longer = low[i : end + 1]
                    if end == n or not (longer in row or longer in row[::-1]):
                        costs.append(math.log10(2 * len(secret_scan.WALKS) * len(row)) + rest(end))
        if i in words:
            costs.append(secret_scan.UNLISTED_WORD + rest(words[i]))
        for pattern, cost in ((secret_scan.DATE, 4.6), (secret_scan.YEAR, 2.0)):
            if m := pattern.match(value, i):
                costs.append(cost + rest(m.end()))
        if m := secret_scan.NUMBER.match(value, i):
            costs.append(sum(c.isdigit() for c in m[0]) + rest(m.end()))
        if m := re.compile(r"(.{1,4}?)\1{2,}", re.S).match(value, i):
            costs.append(each * len(m[1]) + math.log10(len(m[0]) / len(m[1])) + rest(m.end()))
        return min(costs)

    return rest(0)


def test_guess_cost_is_the_least_of_all_splits():
    rng = random.Random(5)
    parts = ["password", "s3cret", "qwerty", "4321", "1999-12-31", "2024", "abab", "aaa", "xK", "#", "-", ".", "7", "12", "Green", "é", "٣"]
    for _ in range(3000):
        value = "".join(rng.choices(parts, k=rng.randint(1, 7)))
        assert guess_cost(value) == pytest.approx(least_cost(value)), value


def test_long_values_take_time_by_their_length():
    for value in ("0123456789" * 10000, "7" * 100000, "1-" * 50000, "ab" * 50000):
        started = time.process_time()
        guess_cost(value)
        assert time.process_time() - started < 5


def test_short_values_and_prefixed_names():
    # All credentials here are made up for this test.
    found = {
        "pwd: kT7$pQ2x": "kT7$pQ2x",
        "DB_PASSWORD=x9$Kq!7vLz#2": "x9$Kq!7vLz#2",
        "client_secret: m4$Zr8wQ": "m4$Zr8wQ",
        "DB_PASSWORD=Tr0ub4dor$9!kQ": "Tr0ub4dor$9!kQ",
    }
    for text, value in found.items():
        assert value in [text[a:b] for a, kind, b in secret_spans(text, 9.0) if kind == 3], text
    assert _mask("x DB_PASSWORD=Tr0ub4dor$9!kQ y", 9.0) == "x DB_[secret] y"
    for word in ("optional", "GitHub", "in/out", "sign-in", "10,000", "24-hour", "<required>"):
        assert secret_spans(f"the token is {word} here", 9.0) == [], word


def test_odd_rows(spark):
    # All credentials here are made up for this test.
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, "the passphrase is xK9#vQ2!mZ7p, and the password is required 😀", "x"),
        (4, "é token=abc token:abcdef " + "0123456789abcdef" * 3, "x"),
        (None, "secret=token:abcdefgh", "x"),
        (5, "a 1 " * 100000 + "AKIA" + "Z9" * 8, "x"),
        (5, "a 1 " * 100000 + "AKIA" + "Z9" * 8, "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_secrets(df).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (1, []),
            (2, []),
            (3, [("guess", 18, 30)]),
            (4, [("assign", 12, 24), ("hex", 25, 73)]),
            (None, []),
            (5, [("access", 400000, 400020)]),
            (5, [("access", 400000, 400020)]),
        ],
        key=str,
    )
    masked = {r.doc_id: r.text for r in mask_secrets(df).collect()}
    assert masked[1] is None and masked[4] == "é token=abc [secret] [secret]"
    assert masked[3].startswith("the passphrase is [secret], and")
    assert mask_secrets(df).columns == df.columns
    assert find_secrets(df.limit(0)).collect() == []
