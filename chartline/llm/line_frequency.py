"""Quality rules for documents, with the frequency of their lines across each source.

Lines that many different documents of one source carry (navigation, notices,
footers) are not content.  Their normalised text is hashed, the distinct
documents that hold each hash are counted per source, and lines above either
limit, a number of documents or a share of them, are taken out.  Documents of which too little is left are rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartline.session import cut_lineage, read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
LEAST_DOCS = 10  # that a line needs in a small source


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document: word and symbol counts, repeated lines and repeated three-word windows.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed`` to the columns of ``docs`` other
    than ``text``.  A null text has no words.
    """
    kept = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split = docs.select(
        *kept,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
    ).select("*", F.size("words").alias("n"), F.array_join("words", "").alias("joined"))

    # A window's code is its hash with its position in the lowest bits, so that
    # sorting plain numbers brings equal windows together.
    bits = F.length(F.bin(F.col("n").cast("bigint")))
    coded = split.withColumn("bits", bits).withColumn(
        "codes",
        F.sort_array(
            F.transform(
                F.slice("words", 1, F.greatest(F.col("n") - 2, F.lit(0))),
                lambda w, i: F.call_function(
                    "shiftleft", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")
                )
                + i,
            )
        ),
    )

    def window_hash(code):
        return F.call_function("shiftright", code, F.col("bits"))

    def place(code):
        return (code - F.call_function("shiftleft", window_hash(code), F.col("bits"))).cast("int")

    def same_window(a, b):
        return (window_hash(a) == window_hash(b)) & (
            F.slice("words", place(a) + 1, F.lit(3)) == F.slice("words", place(b) + 1, F.lit(3))
        )

    repeated = F.filter(
        "codes",
        lambda c, i: F.coalesce(same_window(c, F.get("codes", i + 1)), F.lit(False))
        | F.coalesce(same_window(c, F.get("codes", i - 1)), F.lit(False)),
    )
    measured = coded.withColumn("places", F.sort_array(F.transform(repeated, place))).select(
        *kept,
        F.col("n").cast("bigint").alias("n_words"),
        F.length("joined").cast("bigint").alias("word_chars"),
        F.regexp_count("joined", F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        "n_dup_lines",
        _sum(
            F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
        ).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line of each document: hash of its normalised text, place and words.

    Normalising lower-cases a line and joins its words by single spaces;
    lines without words are left out.
    """
    lines = docs.select(
        "row_key", "host", F.xxhash64("text").alias("content"), F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line")
    )
    normal = F.trim(F.regexp_replace("line", r"[\x20\x09-\x0D]+", " "))
    words = F.regexp_count("line", F.lit(WORD_PATTERN)).cast("bigint")
    return lines.select(
        "row_key", "host", "content", "place", F.xxhash64(normal).alias("line"), words.alias("words")
    ).where("words > 0")


def frequent_lines(lines: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """Lines in at least ``min_docs`` different documents of a host, or in ``min_share`` of them.

    Exact copies of a document count as one document.  The share lets lines of
    small hosts count; it needs ``LEAST_DOCS`` documents, as fewer may just
    quote each other.
    """
    distinct = lines.select("host", "line", "content").distinct()
    counts = distinct.groupBy("host", "line").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= min(min_docs, LEAST_DOCS))
    hosts = (
        lines.select("host", "content").distinct().groupBy(F.col("host").alias("of_host")).agg(F.count(F.lit(1)).alias("all_docs"))
    )
    return (
        counts.join(hosts, F.col("host") == F.col("of_host"))
        .where((F.col("docs") >= min_docs) | (F.col("docs") >= min_share * F.col("all_docs")))
        .select("host", "line", "docs")
    )


def line_frequency_rules(
    docs: DataFrame, min_docs: int = 50, min_share: float = 0.01, min_left: float = 0.5, min_words: int = 50
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Needs ``doc_id``, ``text`` and ``source``.  A document is kept when it
    passes the basic rules (50 words or more, at most half of them in repeated
    windows) and, without the lines that are frequent in its source, still has
    ``min_words`` words and ``min_left`` of its words.

    Returns one row per input row with ``doc_id``, the measures of
    :func:`text_measures`, ``n_frequent_words`` (words in removed lines) and
    ``kept``.  A null text has no words and fails; a null source is a source of
    its own; repeated rows are measured each; an empty table gives an empty
    result.
    """
    # Rows equal in all three columns share a key, and so a verdict.
    keyed = docs.select(
        "doc_id",
        "text",
        F.xxhash64(F.col("source").isNull(), "source").alias("host"),
        F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", "text").alias("row_key"),
    )
    lines = document_lines(keyed)
    frequent = cut_lineage(frequent_lines(lines, min_docs, min_share))
    removed = (
        lines.join(frequent, ["host", "line"])
        .select("row_key", "place", "words")
        .distinct()
        .groupBy("row_key")
        .agg(F.sum("words").alias("n_frequent_words"))
    )
    measured = text_measures(keyed).join(removed, "row_key", "left")
    frequent_words = F.coalesce("n_frequent_words", F.lit(0))
    left = F.col("n_words") - frequent_words
    enough = (frequent_words == 0) | ((left >= min_words) & (left >= min_left * F.col("n_words")))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & enough).alias("kept"),
        frequent_words.alias("n_frequent_words"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return line_frequency_rules(read_table(spark, data_dir, "documents"))
