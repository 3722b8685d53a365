"""Search results, lookups and listings on rows made up for the tests; every expected row is worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

from chartloom.operators import  responses
from tests.test_weekly_run import CALLS, CHARTS, call, chart_row

REQUESTS = "query_no long, search_type string, market string, max_items int"


def page(query, no, items, kind="tracks", more=True, total=None, status=200, attempt=1, minute=0):
    """A landed search page; ``more`` says whether the service names a next page."""
    body = {kind: {"items": items, "total": len(items) if total is None else total, "next": "next" if more else None}}
    return "search", str(query), no, attempt, status, json.dumps(body) if status == 200 else None, datetime(2026, 1, 1, 0, minute)


def track(i, popularity=0, name="T", **more):
    return {"id": i, "name": name, "popularity": popularity, "duration_ms": 2000, **more}


#: Query 1 keeps two pages, as they reach its cap of 3; 2 loses its second page; 3 never got an answer; 4 looks for artists.
ASKED = [(1, "track", "VN", 3), (2, "track", None, 50), (3, "track", None, 50), (4, "artist", "US", 50)]
LANDED = [
    page(1, 1, [track("a", 5), None, ], total=9, minute=1), page(1, 1, [], status=429, minute=0), page(1, 2, [track("b", 7), track("a", 99)], total=8, minute=3, attempt=2),
    page(1, 2, [], status=500, minute=2), page(1, 3, [track("z", 100)], minute=4),
    page(2, 1, [track("b", 1), track("c", None), track("", 3), track("d", 7)], total=120, minute=5), *[page(2, 2, [], status=502, attempt=n, minute=5 + n) for n in (1, 2, 3, 4)],
    page(2, 2, [track("late")], attempt=5, minute=12), page(2, 3, [track("y")], minute=13),
    ("search", "3", 1, 1, None, None, datetime(2026, 1, 1, 0, 20)), page(3, 1, [], status=401, attempt=2, minute=21),
    page(4, 1, [{"id": "x"}], "artists", more=False, total=70, minute=30), page(4, 2, [{"id": "w"}], "artists", minute=31),
]


def landed(spark):
    return spark.createDataFrame(ASKED, REQUESTS), spark.createDataFrame(LANDED + LANDED[:2], CALLS)


DOC = {"id": "a", "uri": "u", "duration_ms": 9, "explicit": True, "external_ids": {"isrc": "I"}, "artists": [{"id": "x"}, {"id": None}],
       "album": {"id": "l", "name": "L", "album_type": "single", "release_date": "2020"}}


def test_track_info_and_resolved_documents(spark):
    calls = spark.createDataFrame([
        call("tracks", "a", 200, {"id": "old"}, 1), call("tracks", "a", 200, DOC, 2), call("tracks", "a", 200, {"id": ""}, 3), call("tracks", "a", 404, minute=4),
        call("tracks", "b", 200, {"id": "a", "name": "moved", "album": None}, 2), call("tracks", "c", 200, minute=1), call("tracks", "d", 200, {"id": "d"}, 1)], CALLS)
    charts = spark.createDataFrame([chart_row("x-weekly-2026-01-01.csv", 1, " lyre:track:a\n"), chart_row("y-weekly-2026-01-01.csv", 5, "a"),
                                    chart_row("x-weekly-2026-01-08.csv", 1, "https://open.lyre.example/track/b?si=1"), chart_row("x-weekly-2026-01-08.csv", 2, "c"),
                                    chart_row("x-weekly-2026-01-08.csv", 3, None), chart_row("undated.csv", 1, "d")], CHARTS)
    one, two = date(2026, 1, 1), date(2026, 1, 8)
    assert {tuple(r) for r in responses.track_info(charts, calls).collect()} == {
        (one, "a", "u", "a", 9, True, "I", "single", "2020", "L", one), (two, "b", None, "a", None, None, None, None, None, None, two)}
    docs = {r["id"]: (r["request_key"], r["name"], r["duration_ms"], r["album_id"], r["artist_ids"]) for r in responses.resolved_track_docs(calls).collect()}
    assert docs == {"old": ("a", None, None, None, []), "a": ("b", "moved", None, None, []), "d": ("d", None, None, None, [])}


def test_feature_records_are_unwrapped(spark):
    body = {"audio_features": [None, {"id": "a", "key": 3, "tempo": None}, {"id": ""}, {"energy": 0.5}, {"id": "a", "energy": 0.25}]}
    calls = spark.createDataFrame([call("audio-features", "a,b", 200, body)] * 2 + [call("audio-features", "c", 500), call("tracks", "a", 200, body)], CALLS)
    out = responses.response_features(calls).select("request_key", "pos", "id", "key", "energy", "tempo").collect()
    assert {tuple(r) for r in out} == {("a,b", 1, "a", 3, None, None), ("a,b", 4, "a", None, 0.25, None)}
