"""Landed files against raw loads, compared with a plain-Python version."""

import datetime as dt
import fnmatch
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from chartline.plans.reconciliation import landed_file_status, reconcile
from tests.conftest import data_dir


def canonical(value):
    """A hashable form that equal JSON values share."""
    if isinstance(value, dict):
        return "object", frozenset((k, canonical(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(canonical, value))
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return "number", Decimal(value)
    return type(value).__name__, value


def parsed(text):
    try:
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None


def brute_force(files, raw):
    loads = defaultdict(Counter)
    for load, text in raw:
        if parsed(text) is not None:
            loads[load][canonical(parsed(text))] += 1
    out = set()
    for path, content in files:
        if not fnmatch.fnmatchcase(path.rpartition("/")[2], "chart_*.json"):
            continue
        elements = parsed(content)
        if not isinstance(elements, list):
            out.add((path, "malformed", None, 0, None))
            continue
        need = Counter(map(canonical, elements))
        held = [load for load, has in loads.items() if need and all(has[e] >= n for e, n in need.items())]
        status = "loaded" if held else "missing" if need else "empty"
        out.add((path, status, len(elements), len(held), min(held, default=None)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_files(spark, scale):
    read = spark.read.parquet
    files = [tuple(r) for r in read(os.path.join(data_dir(scale), "stage_files.parquet")).select("path", "content").collect()]
    raw = [tuple(r) for r in read(os.path.join(data_dir(scale), "raw_tracks.parquet")).select("load_date", "track").collect()]
    out = [tuple(r) for r in landed_file_status(spark, data_dir(scale)).collect()]
    assert len(out) == len(set(out)) and set(out) == brute_force(files, raw)
    assert {r[1] for r in out} >= {"loaded", "empty", "malformed"}


def test_values_compare_whatever_their_layout(spark):
    days = [dt.datetime(2024, 5, d) for d in range(1, 5)]
    files = [
        ("a/chart_a.json", '[{"track": {"n": 1e3, "k": "1e3 \\"", "x": [1.50, -0.0]}}, {"track": null}]'),
        ("a/chart_twice.json", '[{"track": null}, {"track": null}]'),
        ("a/chart_text.json", '[{"track": "1000"}]'),
        ("a/chart_numbers.json", '[ {"b": 25E-1, "a": "\\u00e9\\/"} ]'),
        ("a/chart_none.json", "[]"),
        ("a/chart_object.json", "{}"),
        ("a/Chart_case.json", "[1]"),
    ]
    raw = [
        (days[0], '{"track":{"k":"1e3 \\"","n":1000.0,"x":[1.5,0]}}'), (days[0], '{"track":null}'),
        (days[1], '{"track":null}'), (days[1], '{"track":null}'), (days[2], '{"track":null}'), (days[2], '{"track":null}'),
        (days[3], '{"track":1000}'), (days[3], '{"a":"é/","b":2.5}'), (days[3], "{broken"),
    ]
    found = reconcile(
        spark.createDataFrame(files, "path string, content string"),
        spark.createDataFrame(raw, "load_date timestamp_ntz, track string"),
    )
    out = {tuple(r) for r in found.collect()}
    assert out == brute_force(files, raw)
    assert {(r[0][8:-5], r[1], r[3]) for r in out} == {
        ("a", "loaded", 1), ("twice", "loaded", 2), ("text", "missing", 0), ("numbers", "loaded", 1), ("none", "empty", 0), ("object", "malformed", 0),
    }
