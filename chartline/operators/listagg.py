"""Ordered distinct string aggregation (``LISTAGG(DISTINCT x, sep) WITHIN GROUP (ORDER BY x)``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_name_sets(names: Column) -> Column:
    """Aggregate: the distinct arrays of names in a group.

    Collecting whole per-row arrays lets identical rows (the same track loaded
    many times) collapse in the map-side partial aggregate before the shuffle.
    """
    return F.collect_set(names)


def join_distinct_sorted(name_sets: Column, sep: str = ", ") -> Column:
    """Distinct non-null names of collected arrays, ascending by code point, joined.

    Spark orders strings by their UTF-8 bytes, which is code-point order
    (``B`` < ``b`` < ``É``).  A group with no names gives ``""``.
    """
    names = F.filter(F.flatten(name_sets), lambda x: x.isNotNull())
    return F.array_join(F.array_sort(F.array_distinct(names)), sep)


def listagg_distinct(values: Column, sep: str = ", ") -> Column:
    """Aggregate of scalar values: distinct, ascending by code point, joined by ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(values)), sep)
