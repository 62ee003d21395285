import re
from collections import Counter

from chartline.llm.line_frequency import document_quality, line_frequency_rules
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_brute_force(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").collect()}
    out = document_quality(spark, data_dir("sf0.01")).collect()
    assert len(out) == len(docs)
    for r in out:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == brute_force(docs[r.doc_id]), r.doc_id


def made_up(i, words=80):
    return " ".join(f"w{i}x{j}" for j in range(words))


def test_frequent_lines_reject_depleted_documents(spark):
    notice = " ".join(f"notice{j}" for j in range(100))
    rows = [(i, f"{notice}\n{made_up(i, 60)}", "a") for i in range(30)]  # more notice than text
    rows += [(100 + i, f"{notice}\n{made_up(i + 100, 300)}", "a") for i in range(30)]
    rows += [(200 + i, f"{notice}\n{made_up(i + 200, 60)}", "b") for i in range(3)]  # rare in its source
    rows += [(300 + i, made_up(300), "a") for i in range(40)]  # exact copies are one document
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in line_frequency_rules(df, min_docs=20).collect()}
    assert {i for i, ok in kept.items() if not ok} == set(range(30))


def test_a_notice_counts_in_small_and_very_large_sources(spark):
    notice = " ".join(f"notice{j}" for j in range(100))
    rows = [(i, f"{notice}\n{made_up(i, 60)}", "small") for i in range(12)]
    rows += [(100 + i, made_up(100 + i, 60), "small") for i in range(18)]
    rows += [(1000 + i, f"{notice}\n{made_up(1000 + i, 60)}", "large") for i in range(55)]
    rows += [(2000 + i, made_up(2000 + i, 60), "large") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rejected = {r.doc_id for r in line_frequency_rules(df).where("not kept").collect()}
    assert rejected == {*range(12), *range(1000, 1055)}


def test_odd_rows(spark):
    rows = [
        (1, None, None, "clash"),
        (2, "", "a", None),
        (None, "é x 😀 " * 40, None, None),
        (3, "same words here again " * 30000, "a", None),
        (4, made_up(1), "a", None),
        (4, made_up(1), "a", None),
        (5, "\n \n\t\n", "a", None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, words string")
    out = line_frequency_rules(df, min_docs=1, min_share=0.0).collect()
    assert len(out) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in out:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert found == brute_force(texts[r.doc_id])
    assert [r.n_frequent_words for r in out if r.doc_id == 4] == [80, 80]
    assert line_frequency_rules(df.limit(0)).collect() == []
