"""Mix document sources to target weights by entropy balancing.

The mix gives every document a rate: how many times its words are taken on
average.  Among all rates whose words add up to each source's target, entropy
balancing picks those closest, in relative entropy over words, to taking
everything once.  The convex dual of that problem has one multiplier per
source and is solved by Newton's method; the rates are ``exp(multiplier)``,
equal for short and long documents of a source, so the mix never drives long
documents out.

Rates are rounded into whole copies.  The documents of a source are lined up
by size and copies are handed out at even steps along that line, so every size
is represented and the taken words stay within about one document of the
target.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.session import cut_lineage, read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
NEWTON_STEPS = 60
OFFSETS = 16
CELL_SPLITS = 64


def _source_key(source: Column) -> Column:
    """Text that sorts like the source's code points, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source_key`` and ``source_size``.
    Sources in key order get the ``weights`` in turn and share the total of
    all sizes by weight, but none gets more than ``max_repeats`` times its own
    words; the excess is shared by weight among the others.
    """
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    limited = sizes.select(
        "source_key",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"),
    )
    # Raising a common level, sources reach their limits in the order of limit / weight.
    # The level that uses up all words is the one at the first source still below its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = limited.withColumn("level", (F.sum("source_size").over(everyone) - full) / open_weight)
    is_open = F.col("level") * F.col("weight") < F.col("limit")
    common = F.max(F.when(is_open, F.col("level"))).over(everyone)
    return levels.select(
        "source_key",
        "source_size",
        F.when(is_open, common * F.col("weight")).otherwise(F.col("limit")).alias("target"),
    )


def balanced_rate(size: Column, target: Column, max_repeats: int = MAX_REPEATS) -> Column:
    """``exp(x)`` for the multiplier x that solves ``size * exp(x) = target``.

    Newton's method starts at the largest allowed rate, to the right of the
    root, from where the steps of a convex function never overshoot.
    """
    multiplier = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.log(F.lit(float(max_repeats))),
        lambda x, _: x - (size * F.exp(x) - target) / (size * F.exp(x)),
    )
    return F.when((size > 0) & (target > 0), F.least(F.exp(multiplier), F.lit(float(max_repeats)))).otherwise(
        F.lit(0.0)
    )


def _copies(first: Column, count, rate: Column, offset) -> Column:
    """Copies given to ``count`` documents in line after the first ``first`` ones."""
    return F.floor((first + count) * rate + offset) - F.floor(first * rate + offset)


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many copies of each document the mix takes.

    Needs the columns ``doc_id``, ``text`` and ``source``; others are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words in
    the text), ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``
    (``copies * size``).

    * A null text has size 0.  A null source is a source of its own, last in order.
    * Documents of a source without any words get 0 copies.
    * Rows equal in all three columns are separate documents.
    * The result depends only on the rows, not on their order or partitions.
    * An empty table gives an empty result.
    """
    key = F.xxhash64(F.col("doc_id"))
    sized = cut_lineage(
        docs.select(
            "doc_id",
            "source",
            _source_key(F.col("source")).alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
            key.alias("turn"),
            F.pmod(key, F.lit(CELL_SPLITS)).alias("split"),
        )
    )
    # A cell holds documents of equal size; a common size is split over several cells.
    cells = sized.groupBy("source_key", "size", "split").agg(F.count(F.lit(1)).alias("docs"))
    sizes = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    rates = source_targets(sizes, weights, max_repeats).withColumn(
        "rate", balanced_rate(F.col("source_size"), F.col("target"), max_repeats)
    )
    line = Window.partitionBy("source_key").orderBy("size", "split").rowsBetween(Window.unboundedPreceding, -1)
    placed = cut_lineage(
        cells.withColumn("first", F.coalesce(F.sum("docs").over(line), F.lit(0))).join(rates, "source_key")
    )
    # Of several starting offsets, each source uses the one whose copies come nearest to its target.
    offsets = [(i + 0.5) / OFFSETS for i in range(OFFSETS)]
    words = [F.sum(F.col("size") * _copies(F.col("first"), F.col("docs"), F.col("rate"), o)) for o in offsets]
    chosen = placed.groupBy("source_key").agg(
        F.least(*[F.struct(F.abs(w - F.first("target")).alias("miss"), F.lit(o).alias("offset")) for w, o in zip(words, offsets)])[
            "offset"
        ].alias("offset")
    )
    ranked = sized.withColumn(
        "place", F.row_number().over(Window.partitionBy("source_key", "size", "split").orderBy("turn", "doc_id")) - 1
    )
    copies = F.least(
        _copies(F.col("first") + F.col("place"), 1, F.col("rate"), F.col("offset")), F.lit(max_repeats)
    ).cast("bigint")
    return (
        ranked.join(placed.join(chosen, "source_key"), ["source_key", "size", "split"])
        .withColumn("copies", copies)
        .select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: words taken from each, by source weights 5, 2, 1 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The documents themselves, each repeated as often as the mix takes it.

    Columns stay as they are.  Rows that share ``doc_id`` and ``source`` all
    take the largest number of copies that the mix gave any of them.
    """
    copies = (
        mix_sources(docs)
        .groupBy(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"))
        .agg(F.max("copies").alias("copies"))
        .where("copies > 0")
        .select("mix_id", "mix_source", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("turn"))
    )
    same = docs["doc_id"].eqNullSafe(copies["mix_id"]) & docs["source"].eqNullSafe(copies["mix_source"])
    return docs.join(copies, same).select(*[docs[c] for c in docs.columns])
