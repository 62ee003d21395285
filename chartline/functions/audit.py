"""Audit columns stamped on loaded records."""

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_timestamp() -> _dt.datetime:
    """The current UTC wall-clock time, taken once per run on the driver."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def timestamp_literal(ts: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock value.

    Built from text so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def new_row_id() -> Column:
    """A random version-4 UUID text, lower case."""
    return F.expr("uuid()")


def with_audit_columns(df: DataFrame, load_time: _dt.datetime) -> DataFrame:
    """Add ``row_id`` (fresh UUID per row) and ``load_date`` (one value per run)."""
    return df.withColumns({"row_id": new_row_id(), "load_date": timestamp_literal(load_time)})
