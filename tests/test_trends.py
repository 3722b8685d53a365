"""Trend tables of a small chart history made up for the tests; every expected row is worked out by hand.

Chart x landed in weeks 1, 2 and 4, chart y in weeks 1 and 2. Week 1 of x was downloaded twice; the newer file counts.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from chartloom.operators import graph, trends
from tests.test_weekly_run import CHARTS, TRACKS

W1, W2, W4 = (date(2026, 1, 1) + timedelta(days=7 * n) for n in (0, 1, 3))


def row(chart, week, rank, track, streams, label, peak, previous, weeks, copy="", day=20):
    return (f"{chart}-weekly-{week}{copy}.csv", datetime(2026, 2, day), rank, track and f"lyre:track:{track}", None, f"{track} {week.day}",
            label, peak, previous, weeks, streams)


HISTORY = [
    row("x", W1, 1, "z", 99, "old", 1, -1, 1, " (1)", 19),
    row("x", W1, 1, "a", 10, "L1", 1, -1, 1), row("x", W1, 2, "b", 6, "L2", 2, -1, 5), row("x", W1, 3, None, 4, "L1", 3, 7, 3),
    row("x", W2, 1, "b", 9, "L2", 1, 2, 6), row("x", W2, 2, "a", None, "L1", 1, 1, 2), row("x", W2, 3, "c", 3, "L3", 3, -1, 1),
    row("x", W4, 1, "b", 5, "L2", 1, 4, 8), row("x", W4, 2, "a", 5, "L1", 1, 2, 4),
    row("y", W1, 1, "c", 2, "L1", 1, -1, 1), row("y", W2, 1, "a", 8, "L1", 1, -1, 3),
]
CATALOG = [
    ("a", "A", 1, 100, True, [("p", ""), ("q", ""), ("p", "")], ("", "2025-12-31"), None, datetime(2026, 1, 2)),
    ("a", "A", 9, 999, False, [("old", ""), ("p", "")], ("", "1999-01-01"), None, datetime(2026, 1, 1)),
    ("b", "B", 1, 200, False, [("q", ""), ("", ""), (None, "")], ("", "2026"), None, datetime(2026, 1, 1)),
    ("c", "C", 1, None, None, [], ("", "2026-01-03"), None, datetime(2026, 1, 1)),
]


@pytest.fixture(scope="module")
def charts(spark):
    return spark.createDataFrame(HISTORY + HISTORY[1:4], CHARTS)


@pytest.fixture(scope="module")
def tracks(spark):
    return spark.createDataFrame(CATALOG, TRACKS)


EXPECTED = {
    "debuts_and_reentries": {("x", W1, 3, 1, 1, 1, "a 1"), ("x", W2, 3, 1, 0, 3, "c 8"), ("x", W4, 2, 0, 0, None, None),
                             ("y", W1, 1, 1, 0, 1, "c 1"), ("y", W2, 1, 0, 1, None, None)},
    "chart_movers": {("x", W1, "up", 1, 3, 7, 4, "None 1"), ("x", W2, "up", 1, 1, 2, 1, "b 8"), ("x", W2, "down", 1, 2, 1, -1, "a 8"),
                     ("x", W4, "up", 1, 1, 4, 3, "b 22")},
    "label_concentration": {("x", W1, 2, 5800.0, "L1", 0.7), ("x", W2, 3, 6250.0, "L2", 0.75), ("x", W4, 2, 5000.0, "L1", 0.5),
                            ("y", W1, 1, 10000.0, "L1", 1.0), ("y", W2, 1, 10000.0, "L1", 1.0)},
    "track_chart_runs": {("x", "a", W1, W4, 3, 2, 1, 15), ("x", "b", W1, W4, 3, 2, 1, 20), ("x", "c", W2, W2, 1, 1, 3, 3),
                         ("y", "c", W1, W1, 1, 1, 1, 2), ("y", "a", W2, W2, 1, 1, 1, 8)},
    "cross_chart_spread": {("a", 2, W1, ("x",), 7), ("b", 1, W1, ("x",), 0), ("c", 2, W1, ("y",), 7)},
    "chart_overlap": {(W2, "x", "y", 1, 1 / 3)},
    "weekly_turnover": {("x", W2, 3, 1, 0, 1 / 3), ("y", W2, 1, 1, 1, 1.0)},
    "number_one_runs": {("x", "a", W1, W1, 1, 10), ("x", "b", W2, W2, 1, 9), ("x", "b", W4, W4, 1, 5), ("y", "c", W1, W1, 1, 2), ("y", "a", W2, W2, 1, 8)},
    "streams_moving_average": {
        ("x", W1, "a", 1, 10, 1, 2.5), ("x", W1, "b", 2, 6, 1, 1.5), ("x", W2, "b", 1, 9, 2, 3.75), ("x", W2, "a", 2, None, 2, 2.5), ("x", W2, "c", 3, 3, 1, 0.75),
        ("x", W4, "b", 1, 5, 3, 5.0), ("x", W4, "a", 2, 5, 3, 3.75), ("y", W1, "c", 1, 2, 1, 0.5), ("y", W2, "a", 1, 8, 1, 2.0)},
    "year_end_chart": {("x", 2026, 1, "b", "b 22", 20, 3, 1), ("x", 2026, 2, "a", "a 22", 15, 3, 1), ("x", 2026, 3, "c", "c 8", 3, 1, 3),
                       ("y", 2026, 1, "a", "a 8", 8, 1, 1), ("y", 2026, 2, "c", "c 1", 2, 1, 1)},
    "chart_history_rebuild": {
        ("x", W1, 1, "a", 1, -1, 1, 1, -1, 1, True), ("x", W1, 2, "b", 2, -1, 5, 2, -1, 1, False), ("x", W1, 3, None, 3, 7, 3, None, None, None, False),
        ("x", W2, 1, "b", 1, 2, 6, 1, 2, 2, False), ("x", W2, 2, "a", 1, 1, 2, 1, 1, 2, True), ("x", W2, 3, "c", 3, -1, 1, 3, -1, 1, True),
        ("x", W4, 1, "b", 1, 4, 8, 1, -1, 3, False), ("x", W4, 2, "a", 1, 2, 4, 1, -1, 3, False),
        ("y", W1, 1, "c", 1, -1, 1, 1, -1, 1, True), ("y", W2, 1, "a", 1, -1, 3, 1, -1, 1, False)},
}
WITH_CATALOG = {
    "release_to_debut_lag": {("a", date(2025, 12, 31), W1, 1, 1), ("c", date(2026, 1, 3), W1, -2, 1)},
    "chart_week_summary": {("x", W1, 3, 20, 2, 2, 0.625, 150.0), ("x", W2, 3, 12, 3, 3, 0.0, 150.0), ("x", W4, 2, 10, 2, 2, 0.5, 150.0),
                           ("y", W1, 1, 2, 1, 1, 0.0, None), ("y", W2, 1, 8, 1, 1, 1.0, 100.0)},
}


def rows(df):
    """Rows as tuples, with numbers rounded to nine places."""
    plain = lambda v: round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
    found = [tuple(map(plain, r)) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def rounded(want):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want}


@pytest.mark.parametrize("name", EXPECTED)
def test_chart_trends(charts, name):
    assert rows(getattr(trends, name)(charts)) == rounded(EXPECTED[name])


@pytest.mark.parametrize("name", WITH_CATALOG)
def test_trends_with_catalogue_facts(charts, tracks, name):
    assert rows(getattr(trends, name)(charts, tracks)) == rounded(WITH_CATALOG[name])


def test_artists_share_streams_and_tracks(charts, tracks):
    totals = {r for r in rows(trends.artist_stream_totals(charts, tracks)) if r[:2] != ("x", W2)}
    assert totals == {("x", W1, "q", 2, 16, 1), ("x", W1, "p", 1, 10, 2), ("x", W4, "q", 2, 10, 1), ("x", W4, "p", 1, 5, 2),
                      ("y", W2, "p", 1, 8, 1), ("y", W2, "q", 1, 8, 1)}
    assert rows(graph.artist_collab_pairs(charts, tracks)) == {("p", "q", 1, 23)}
