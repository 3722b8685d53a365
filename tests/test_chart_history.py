"""Chart-history jobs on small charts whose results can be worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from chartloom.operators import trends

SCHEMA = ("source_file string, file_modified timestamp, rank int, uri string, artist_names string, track_name string, "
          "source string, peak_rank int, previous_rank int, weeks_on_chart int, streams bigint")
START = dt.date(2026, 1, 1)


def charts(spark, rows):
    """Chart rows from (chart, week, rank, track, previous_rank, weeks_on_chart, streams); each lands twice."""
    out = []
    for chart, week, rank, track, previous, weeks, streams in rows:
        day = START + dt.timedelta(weeks=week)
        out.append((f"{chart}-weekly-{day}.csv", dt.datetime(2026, 1, 2) + dt.timedelta(weeks=week), rank,
                    f"lyre:track:{track}", "A", "T", "L", rank, previous, weeks, streams))
    return spark.createDataFrame(out * 2, SCHEMA)


def test_survival_of_debuts(spark):
    rows = [("x", 0, 1, "a", -1, 1, 9), ("x", 1, 1, "a", 1, 2, 9), ("x", 0, 2, "b", -1, 1, 9), ("x", 1, 2, "c", -1, 1, 9),
            ("x", 2, 1, "c", 2, 2, 9), ("x", 2, 2, "old", -1, 7, 9)]
    got = {(r["chart"], r["week"]): (r["at_risk"], r["dropped"], r["survival"])
           for r in trends.chart_survival(charts(spark, rows)).collect()}
    # b drops out after a week, a after two; c still stands in the last week that landed.
    assert got == {("x", 1): (3, 1, 1 - 1 / 3), ("x", 2): (2, 1, (1 - 1 / 3) * 0.5)}


def test_lead_and_lag_between_charts(spark):
    rows = [(c, 0, 1, f"first{c}", 1, 5, 9) for c in "xy"]
    rows += [("x", 1, 2, "a", -1, 1, 9), ("y", 3, 2, "a", -1, 1, 9), ("x", 2, 3, "b", -1, 1, 9), ("y", 2, 3, "b", -1, 1, 9),
             ("y", 1, 4, "firstx", -1, 1, 9)]
    got = [tuple(r) for r in trends.market_lead_lag(charts(spark, rows)).collect()]
    assert got == [("x", "y", 2, 1, 0, 1, 7.0)]


def test_breakout_stands_out_from_usual_growth(spark):
    now = {"a": 100, "b": 110, "c": 90, "d": 800}
    rows = [("x", 0, i, t, 1, 2, 100) for i, t in enumerate(now, 1)] + [("x", 1, i, t, 1, 2, n) for i, (t, n) in enumerate(now.items(), 1)]
    got = {r["track_id"]: r for r in trends.breakout_scores(charts(spark, rows)).collect()}
    growth = {t: math.log(n / 100) for t, n in now.items()}
    usual = (growth["a"] + growth["b"]) / 2
    off = sorted(abs(g - usual) for g in growth.values())
    assert len(got) == 4 and math.isclose(got["d"]["score"], 0.6745 * (growth["d"] - usual) / ((off[1] + off[2]) / 2))
    assert max(got.values(), key=lambda r: r["score"])["track_id"] == "d"


def test_features_against_weeks_on_chart(spark):
    rows = [("x", 0, 1, "a", 1, 1, 9), ("x", 0, 2, "b", 1, 2, 9), ("x", 1, 2, "b", 1, 3, 9), ("x", 0, 3, "c", 1, 2, 9)]
    names = trends.HISTORY_FEATURES
    data = [("a", 0.1, 5.0), ("b", 0.3, 5.0), ("b", None, 5.0), ("c", 0.2, float("nan"))]
    features = spark.createDataFrame([(i, x, y, *[None] * (len(names) - 2)) for i, x, y in data],
                                     "id string, " + ", ".join(f"{n} double" for n in names))
    got = {(r["track_id"], r["feature"]): r for r in trends.chart_feature_history(charts(spark, rows), features).collect()}
    assert set(got) == {("a", names[0]), ("b", names[0]), ("c", names[0]), ("a", names[1]), ("b", names[1])}
    assert math.isclose(got["b", names[0]]["correlation"], 1.0) and got["b", names[0]]["weeks"] == 3
    assert got["a", names[1]]["correlation"] is None
