"""Lateral flatten of JSON objects and arrays held in variant columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartline.functions import json as js


def flatten_object(df: DataFrame, obj: Column, keep: list) -> DataFrame:
    """One row per top-level key of ``obj`` beside the ``keep`` columns.

    ``value`` is the JSON text of the key's value (a JSON null gives the text
    ``null``).  Not recursive: nested objects stay whole.  Rows whose value is
    NULL, no object or an empty object give no rows.
    """
    return df.select(*keep, F.explode(js.as_object(obj)).alias("key", "v")).select(
        *keep, "key", js.json_text(F.col("v")).alias("value")
    )


def flatten_array(df: DataFrame, arr: Column, keep: list, outer: bool = False) -> DataFrame:
    """One row per element of the array ``arr`` (0-based ``pos`` and variant ``element``).

    Inner by default: an empty, NULL or non-array value drops the parent row;
    with ``outer`` the parent is kept with NULL ``pos`` and ``element``.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    return df.select(*keep, gen(js.as_array(arr)).alias("pos", "element"))
