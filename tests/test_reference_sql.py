"""Every deterministic job equals its reference SQL run by DuckDB on the same tables."""

import pytest

from chartline.plans import (
    transform,
    transform_sql,
)
from tests.conftest import data_dir
from tests.helpers import bag, duck, duck_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_chart_transform_matches_reference_sql(spark, scale):
    df = transform.transform_raw_tracks(spark, data_dir(scale))
    rows = df.drop("load_timestamp").collect()
    _, expected = duck_rows(duck(data_dir(scale)), transform_sql.CHART_ROWS_SQL)
    assert bag(rows) == bag(expected)
    assert df.select("load_timestamp").distinct().count() == 1


def test_backfill_reruns_leave_one_copy(spark):
    df = transform.backfill_transform(spark, data_dir("sf0.01"))
    rows = df.drop("range_start").collect()
    _, expected = duck_rows(duck(data_dir("sf0.01")), transform_sql.CHART_ROWS_SQL)
    assert bag(rows) == bag(expected)
