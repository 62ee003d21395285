"""Order-independent fingerprints of bags of strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bag_fingerprint_aggs(text: Column) -> list:
    """Aggregates that together identify a bag (multiset) of strings.

    Row count, total length and the sums of two independent 64-bit hashes
    (summed as decimals, so they never overflow).  Equal bags always give
    equal fingerprints; different bags collide with negligible probability.
    All four are algebraic, so they partially aggregate before any shuffle.
    """
    h1 = F.xxhash64(text).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("bag-fingerprint"), text).cast("decimal(20,0)")
    return [
        F.count(F.lit(1)).alias("fp_rows"),
        F.sum(F.length(text)).alias("fp_len"),
        F.sum(h1).alias("fp_h1"),
        F.sum(h2).alias("fp_h2"),
    ]


FINGERPRINT_COLUMNS = ["fp_rows", "fp_len", "fp_h1", "fp_h2"]
