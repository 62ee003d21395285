"""Pivot key/value rows into wide rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartline.functions import json as js


def pivot_key_values(kv: DataFrame, id_cols: list, keys: list, prefix: str = "k_") -> DataFrame:
    """Pivot ``(id_cols, key, value)`` rows into one row per id over ``keys``.

    Keys outside the list are ignored and an absent key gives NULL.  Each
    (id, key) holds one value, so ``first`` equals ``MAX`` and also works on
    values that cannot be ordered.  The explicit key list keeps Spark from
    collecting the distinct keys on the driver.
    """
    wide = kv.groupBy(*id_cols).pivot("key", keys).agg(F.first("value", ignorenulls=True))
    return wide.select(*id_cols, *[F.col(f"`{k}`").alias(prefix + k) for k in keys])


def key_path(key: str) -> str:
    """A variant path selecting one top-level key, quoted so any key name works."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def extract_keys(obj: Column, keys: list, prefix: str = "k_") -> list:
    """Columns holding the JSON text of each listed key of ``obj`` (NULL when absent).

    The direct form of flatten-then-pivot: identical result, no shuffle.
    """
    return [js.json_text(js.get(obj, key_path(k))).alias(prefix + k) for k in keys]
