"""Shared parts of the near-duplicate operators: shingle sets, exact verification and grouping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartline.operators.graph import connected_components
from chartline.session import cut_lineage

SHINGLE_WORDS = 5
MOST_POWERS = 2**20 + 512
BROADCAST_IDS = 1_000_000
PARITIES = 16  # numbers of 64 bits that sketch a set

_random = np.random.default_rng(20240101)
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Powers of an odd number and of its inverse, modulo 2**64.
UP, DOWN = (
    np.cumprod(np.append(np.uint64(1), np.full(MOST_POWERS, base, np.uint64)), dtype=np.uint64)
    for base in (_BASE, pow(_BASE, -1, 2**64))
)
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)], np.int8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _letters(text: str) -> tuple:
    """Bytes of a text with A-Z lower-cased, and where its words start and end."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[raw], prepend=np.int8(0), append=np.int8(0)))
    return raw, edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of a text, with A-Z lower-cased.

    The hash sums up a value for each byte, times a power for its place.
    """
    raw, start, end = _letters(text)
    if len(raw) < len(UP):
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw] * UP[: len(raw)], out=sums[1:])
        return mix((sums[end] - sums[start]) * DOWN[start])
    # Longer texts than the tables of powers: places are counted within each word.
    lengths = end - start
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.append(np.uint64(1), np.full(lengths.max(initial=0), _BASE, np.uint64)), dtype=np.uint64)
    values = BYTE_VALUES[raw[np.repeat(start, lengths) + place]] * powers[place]
    return mix(np.add.reduceat(values, first)) if len(first) else values


def word_endings(text: str) -> np.ndarray:
    """One 64-bit hash per word of its last two bytes."""
    raw, start, end = _letters(text)
    return mix(raw[end - 1].astype(np.uint64) * np.uint64(256) + raw[np.maximum(end - 2, start)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words that follow each other."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += words[i : count + i] * _PLACES[i]
    return mix(total)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; fewer words make one shingle."""
    if len(words) == 0:
        return words
    total = shingle_hashes(words, min(len(words), SHINGLE_WORDS))
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]


def similar(a: bytes, b: bytes, percent: int) -> bool:
    """Whether two packed sets share at least ``percent`` % of their union."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def only_ids(df: DataFrame, column: str, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows whose ``column`` is among ``ids``, or the others with ``keep=False``.

    A short list is broadcast, a longer one joined by shuffle.
    """
    ids = ids.select(F.col(ids.columns[0]).alias(column))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, "left_semi" if keep else "left_anti")


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar.  ``sets`` has ``node`` and packed ``elements``."""

    @F.udf("boolean", useArrow=True)
    def linked(x, y):
        return similar(x, y, percent)

    left = sets.select(F.col("node").alias("a"), F.col("elements").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("elements").alias("y"))
    return pairs.join(left, "a").join(right, "b").where(linked("x", "y")).select("a", "b")


def _of_like_size(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes allow them to be similar, so that the sets of others need not be sent."""
    sizes = sets.select("node", F.octet_length("elements").alias("size"))
    left, right = (sizes.select(F.col("node").alias(n), F.col("size").alias(f"size_{n}")) for n in "ab")
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return pairs.join(left, "a").join(right, "b").where(near).select("a", "b")


def _neighbours(keys: DataFrame, components: DataFrame, samples: int, salt: int) -> DataFrame:
    """Pairs of nodes of different components that follow each other under a shared key.

    Every node takes part with ``samples`` of its keys, chosen alike by all
    nodes.  The order under each key is random, so that a node of a large group
    meets a new neighbour with every key.
    """
    picks = [F.min(F.struct(F.xxhash64("key", F.lit(salt + i)).alias("order"), "key")).alias(f"pick{i}") for i in range(samples)]
    chosen = F.array_distinct(F.array(*[F.col(f"pick{i}")["key"] for i in range(samples)]))
    picked = keys.groupBy("node").agg(*picks).select("node", F.explode(chosen).alias("key")).join(components, "node")
    line = Window.partitionBy("key").orderBy(F.xxhash64("node", "key"), "node")
    after = F.lead(F.struct("node", "component")).over(line)
    pairs = picked.select("node", "component", after.alias("after")).where("component != after.component")
    return pairs.select(F.least("node", "after.node").alias("a"), F.greatest("node", "after.node").alias("b")).distinct()


def _open_nodes(keys: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes with their component that share enough keys with other components to link to one."""
    line = Window.partitionBy("key")
    mixed = F.min("component").over(line) != F.max("component").over(line)
    rows = keys.join(components, "node").withColumn("mixed", mixed).where("mixed")
    enough = rows.groupBy("node", "need", "component").agg(F.count(F.lit(1)).alias("found")).where("found >= need")
    return cut_lineage(enough.select("node", "component").distinct())


def _element_rows(batches):
    for batch in batches:
        for node, packed in zip(*(c.to_pylist() for c in batch.columns)):
            elements = np.frombuffer(packed, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(elements), node)), pa.array(elements)], ["node", "element"])


def _described(batches):
    """Size of each set, and for 64 * ``PARITIES`` classes of elements whether it has an odd number of them."""
    for batch in batches:
        sets = [np.frombuffer(packed, np.uint16)[::4] % (64 * PARITIES) for packed in batch.column("elements").to_pylist()]
        odd = [np.packbits(np.bincount(s, minlength=64 * PARITIES) & 1).view(np.int64) for s in sets]
        odd = np.array(odd, np.int64).reshape(-1, PARITIES)
        columns = [batch.column("node"), batch.column("component"), pa.array([len(s) for s in sets], pa.int64())]
        names = ["node", "component", "size", *(f"odd{i}" for i in range(PARITIES))]
        yield pa.RecordBatch.from_arrays(columns + [pa.array(odd[:, i].copy()) for i in range(PARITIES)], names)


def _remaining_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair of nodes of different components that can be similar.

    With the elements of all sets in one order, rarest first, two similar sets
    share one of their first elements: the larger one among as many as it may
    lack in the smaller one, and one more.  Elements that only one set has
    come first and match nothing.
    """
    odd = [f"odd{i}" for i in range(PARITIES)]
    schema = ", ".join(f"{c} long" for c in ("node", "component", "size", *odd))
    described = cut_lineage(sets.join(nodes, "node").select("node", "component", "elements").mapInArrow(_described, schema))
    rows = sets.join(nodes, "node", "left_semi").select("node", "elements").mapInArrow(_element_rows, "node long, element long")
    spread = F.count(F.lit(1)).over(Window.partitionBy("element"))
    of_node = Window.partitionBy("node")
    shared = rows.withColumn("spread", spread).where("spread > 1").select(
        "node",
        "element",
        F.row_number().over(of_node.orderBy("spread", "element")).alias("place"),
        F.count(F.lit(1)).over(of_node).alias("found"),
    )
    place = F.col("place") + F.col("size") - F.col("found")
    lacks = F.col("size") * (100 - percent)
    first = cut_lineage(shared.join(described, "node").where(place <= F.floor(lacks / 100) + 1).withColumn("place", place))
    smaller = first.where(F.col("place") <= F.floor(lacks / (100 + percent)) + 1)
    left, right = (
        df.select("element", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "place", *odd)))
        for df, side in ((smaller, "a"), (first, "b"))
    )
    fits = (F.col("size_a") <= F.col("size_b")) & (100 * F.col("size_a") >= percent * F.col("size_b"))
    # Of the first element that two sets share, both sides hold what they can still share after it.
    still = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + 1
    fits &= (100 + percent) * still >= percent * (F.col("size_a") + F.col("size_b"))
    # Every class of elements with an odd number in one set only has an element that the sets don't share.
    apart = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in odd)
    fits &= (100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    pairs = left.join(right, "element").where(fits & (F.col("component_a") != F.col("component_b")))
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def link_similar(keys: DataFrame, sets: DataFrame, percent: int, samples: int = 8) -> DataFrame:
    """Component of every node that has a link, given candidates that share a key.

    ``keys`` has ``node``, ``key`` and ``need``: a pair can only be similar
    when it shares at least ``need`` keys of either side.  Returns ``node`` and
    ``component`` (its smallest node).

    Most members of a large group are linked in a few rounds, in which each
    node meets one neighbour under each of a few sampled keys.  The rounds end
    when they link few nodes.  Every pair that can be similar and is not in one
    component by then is verified after that, so no component is missed.
    """
    nodes = cut_lineage(keys.select(F.col("node").alias("id")).distinct())
    components = nodes.select(F.col("id").alias("node"), F.col("id").alias("component"))
    links, few, number, searching = None, nodes.count() // 50, 0, True
    while searching:
        pairs = _of_like_size(_neighbours(keys, components, samples, number * samples), sets, percent)
        found = cut_lineage(verified_links(pairs, sets, percent))
        searching = found.count() > few
        if not searching:
            pairs = _remaining_pairs(_open_nodes(keys, components), sets, percent)
            found = found.unionByName(cut_lineage(verified_links(pairs, sets, percent)))
        links = found if links is None else links.unionByName(found)
        components = cut_lineage(connected_components(nodes, links).select(F.col("id").alias("node"), "component"))
        number += 1
    return components
