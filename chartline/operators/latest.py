"""Pick one row per key by an ordering, as a skew-safe aggregate."""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def first_by(df: DataFrame, keys: list, order: list, columns: list) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` from the row smallest by ``order``.

    ``order`` is a list of sort keys compared left to right (see :func:`asc`,
    :func:`desc` and :func:`desc_time`).  Implemented with ``min_by`` over
    structs, a partial aggregate, so a hot key is reduced on every partition
    before the shuffle instead of being sorted in one task.
    """
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def asc(col: Column) -> Column:
    """Ascending sort key, NULLs last."""
    return F.struct(col.isNull().alias("n"), col.alias("v"))


def desc(col: Column) -> Column:
    """Descending sort key for numbers, NULLs last."""
    return F.struct(col.isNull().alias("n"), (-col).alias("v"))


def desc_time(col: Column) -> Column:
    """Descending sort key for TIMESTAMP_NTZ values, NULLs last."""
    epoch = F.lit(_EPOCH.isoformat(sep=" ")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col)
    return F.struct(col.isNull().alias("n"), (-micros).alias("v"))
