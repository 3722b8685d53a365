"""Column helpers on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartloom.functions import (chart_date_from_file, chart_name, last_uri_segment,
                                 normalize_track_id, snap_to_thursday)


def test_normalize_track_id(spark):
    cases = [("\t lyre:track:abc \n", "abc"), ("https://open.lyre.example/track/abc?si=1", "abc"),
             ("https://open.lyre.example/track/abc/extra", "abc"), ("abc", "abc"),
             ("lyre:album:abc", "lyre:album:abc"), (None, None), (" abc ", "abc")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "u string")
    got = [r[0] for r in df.select(normalize_track_id("u")).collect()]
    assert got == [want for _, want in cases]


def test_normalize_is_idempotent_and_agrees_on_plain_uris(spark):
    df = spark.createDataFrame([("lyre:track:x1",), (" https://open.lyre.example/track/y?a=b ",)], "u string")
    once = df.select(normalize_track_id("u").alias("n"))
    twice = once.select(normalize_track_id("n").alias("n2"), "n")
    assert all(r.n == r.n2 for r in twice.collect())
    plain = df.limit(1).select((normalize_track_id("u") == last_uri_segment("u")).alias("a")).first()
    assert plain.a


def test_file_name_keys(spark):
    df = spark.createDataFrame([("regional-vn-weekly-2026-05-28.csv",), ("regional-vn-weekly-export-00207.csv",),
                                ("citytop-hanoi-weekly-2026-13-45.csv",)], "f string")
    rows = df.select(chart_name("f").alias("c"), chart_date_from_file("f").alias("d")).collect()
    assert [r.c for r in rows] == ["regional-vn", "regional-vn", "citytop-hanoi"]
    assert [r.d for r in rows] == [dt.date(2026, 5, 28), None, None]


def test_snap_to_thursday(spark):
    days = [dt.date(2026, 5, 27), dt.date(2026, 5, 28), dt.date(2026, 5, 30), dt.date(2026, 6, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(snap_to_thursday("d")).collect()]
    assert got == [dt.date(2026, 5, 21), dt.date(2026, 5, 28), dt.date(2026, 5, 28), dt.date(2026, 5, 28)]
    again = df.select(snap_to_thursday(snap_to_thursday("d"))).collect()
    assert [r[0] for r in again] == got


def test_chart_calendar_with_locators(spark):
    from chartloom.functions import chart_calendar
    anchors = spark.createDataFrame([(dt.date(2026, 5, 30),)], "anchor date")
    rows = chart_calendar(anchors, "anchor", 3, "https://charts.example/regional-vn/weekly").orderBy("week_no").collect()
    assert [r.chart_date for r in rows] == [dt.date(2026, 5, 28), dt.date(2026, 5, 21), dt.date(2026, 5, 14)]
    assert rows[0].locator == "https://charts.example/regional-vn/weekly/2026-05-28"
    assert chart_calendar(anchors, "anchor", 0).count() == 0


def test_files_without_a_date_take_the_fallback(spark):
    df = spark.createDataFrame([("regional-vn-weekly-2026-05-28.csv",), ("regional-vn-weekly.csv",), (None,)], "f string")
    days = df.select(chart_date_from_file("f", F.lit("2026-06-04")).cast("string").alias("d")).collect()
    assert [r["d"] for r in days] == ["2026-05-28", "2026-06-04", "2026-06-04"]
