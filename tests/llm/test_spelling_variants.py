import random
import re
from collections import Counter

from chartline.llm.spelling_variants import near_pairs, spelling_variants
from tests.conftest import data_dir


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near, form = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def found(df):
    rows = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_sorted_scan_finds_every_pair():
    rng = random.Random(2)
    for known in (0, 2):
        words = sorted({"ab"[:known] + "".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(300)})
        pairs = {(a, b) for a in range(len(words)) for b in range(a + 1, len(words)) if one_edit(words[a], words[b])}
        out = list(near_pairs(words, known))
        assert len(out) == len(set(out)) and set(out) == pairs


def test_matches_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcÉé", k=rng.randint(5, 9))) for _ in range(60)]
    texts = []
    for w in words:
        for times in (1, 7, 40, 250):  # chains of ever more frequent spellings
            texts += [w.upper() if w.isascii() else w] * times
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "c", "ab"]) + w[i + 1 :]
    rng.shuffle(texts)
    texts = [", ".join(texts[i : i + 50]) for i in range(0, len(texts), 50)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    expected = brute_force(texts)
    assert found(spelling_variants(df)) == expected
    assert any(root != form and form for _, form, root, *_ in expected)


def test_given_documents(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    assert found(spelling_variants(docs)) == brute_force([r.text for r in docs.collect()])


def test_odd_rows(spark):
    rows = [(None, 1), ("", 1), ("short 12345678", 1), ("Ébauche " * 30 + "ébauche " * 6, 1), ("letters " * 100000 + "letterss " * 5, 2)] + [("lettres", 3)] * 5
    df = spark.createDataFrame(rows, "text string, n int")
    assert found(spelling_variants(df)) == {
        ("Ébauche", None, "Ébauche", 30, 1, None),
        ("ébauche", "Ébauche", "Ébauche", 6, 1, 30),
        ("letters", None, "letters", 100000, 1, None),
        ("letterss", "letters", "letters", 5, 1, 100000),
        ("lettres", None, "lettres", 5, 0, None),
    }
    assert spelling_variants(df.limit(0)).collect() == []
