"""Near-duplicate detection between sets with MinHash and banded LSH.

Each set gets a MinHash signature of ``num_hashes`` values, computed inside
the row with higher-order functions.  Signatures are cut into bands; sets that
agree on a whole band become candidates, and candidates are scored with their
exact Jaccard similarity.  With 20 bands of 5 rows a pair with similarity
0.85 is a candidate with probability above 0.9999.

Sets with identical members are first merged into one class, so repeated
identical snapshots are compared once; members of one class pair with each
other at similarity 1.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signature(members, num_hashes: int):
    """Array of ``num_hashes`` minimum 64-bit hashes of the members, one per seed."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.array_min(F.transform(members, lambda m: F.xxhash64(m, i))),
    )


def band_keys(signature, bands: int, rows: int):
    """One hash per band of ``rows`` consecutive signature values."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(j, F.slice(signature, j * rows + 1, F.lit(rows))),
    )


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_sets(
    sets: DataFrame,
    id_cols: list,
    members_col: str,
    min_similarity: float = 0.7,
    bands: int = 20,
    rows: int = 5,
) -> DataFrame:
    """Pairs of sets whose Jaccard similarity is at least ``min_similarity``.

    Output columns: ``a_<id>`` and ``b_<id>`` for each id column, with the
    ``a`` ids smaller than the ``b`` ids in column order, and ``similarity``.
    """
    ident = F.struct(*[F.col(c) for c in id_cols])
    classes = sets.groupBy(F.col(members_col).alias("members")).agg(F.collect_list(ident).alias("ids"))
    classes = classes.withColumn("cls", F.xxhash64("members"))
    sig = minhash_signature(F.col("members"), bands * rows)
    banded = classes.select("cls", F.posexplode(band_keys(sig, bands, rows)).alias("band", "bkey"))
    left = banded.select("band", "bkey", F.col("cls").alias("ca"))
    right = banded.select("band", "bkey", F.col("cls").alias("cb"))
    cand = left.join(right, ["band", "bkey"]).where(F.col("ca") < F.col("cb")).select("ca", "cb").distinct()
    ca = classes.select(F.col("cls").alias("ca"), F.col("members").alias("ma"), F.col("ids").alias("ia"))
    cb = classes.select(F.col("cls").alias("cb"), F.col("members").alias("mb"), F.col("ids").alias("ib"))
    scored = cand.join(ca, "ca").join(cb, "cb").withColumn("similarity", _jaccard(F.col("ma"), F.col("mb")))
    scored = scored.where(F.col("similarity") >= min_similarity)
    across = scored.select(F.explode("ia").alias("x"), "ib", "similarity").select(
        "x", F.explode("ib").alias("y"), "similarity"
    )
    within = classes.where(F.size("ids") > 1).select(F.explode("ids").alias("x"), "ids").select(
        "x", F.explode("ids").alias("y"), F.lit(1.0).alias("similarity")
    )
    pairs = across.unionByName(within).where(F.col("x") != F.col("y"))
    lo = F.least("x", "y")
    hi = F.greatest("x", "y")
    ordered = pairs.select(lo.alias("a"), hi.alias("b"), "similarity")
    ordered = ordered.where(F.col("a") != F.col("b")).dropDuplicates(["a", "b"])
    return ordered.select(
        *[F.col("a")[c].alias(f"a_{c}") for c in id_cols],
        *[F.col("b")[c].alias(f"b_{c}") for c in id_cols],
        "similarity",
    )
