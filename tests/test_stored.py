"""Stored forms of the raw documents against plain Python over the same rows."""

import json
from collections import defaultdict

import pytest

from chartline.functions.names import _normalize_one
from chartline.plans import graph_reports
from tests.conftest import data_dir

SCALES = ("sf0.001", "odd")


def tracks(spark, scale):
    """(load_date, text, parsed track or None) of every raw row."""
    for r in spark.read.parquet(data_dir(scale) + "/raw_tracks.parquet").collect():
        try:
            t = json.loads(r["track"]).get("track")
        except (TypeError, ValueError, AttributeError):
            t = None
        yield r, t if isinstance(t, dict) else None


@pytest.mark.parametrize("scale", SCALES)
def test_songs_match_union_find(spark, scale):
    root, shared = {}, defaultdict(list)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for _, t in tracks(spark, scale):
        if t and t.get("id") is not None:
            root.setdefault(t["id"], t["id"])
            isrc = (t.get("external_ids") or {}).get("isrc")
            if isrc is not None:
                shared["isrc", isrc].append(t["id"])
            title = _normalize_one(t["name"]) if t.get("name") else None
            for a in t.get("artists") or []:
                if title and a.get("id") is not None:
                    shared[title, a["id"]].append(t["id"])
    for ids in shared.values():
        for i in ids:
            lo, hi = sorted((find(ids[0]), find(i)))
            root[hi] = lo
    groups = defaultdict(set)
    for i in root:
        groups[find(i)].add(i)
    expected = {(i, min(g), len(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in graph_reports.song_identity(spark, data_dir(scale)).collect()} == expected
