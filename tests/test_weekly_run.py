"""The weekly run and the audits around it, on small tables. All rows and file contents are made up for the tests."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chartloom.operators import artist_names, reconcile, responses, warehouse, weekly
from chartloom.plans import enrichment
from chartloom.sources.chart_csv import CHART_CSV_HEADER
from chartloom.sources.tables import read_table
from tests.conftest import data_dir

HEADER = "\ufeff" + ",".join(CHART_CSV_HEADER)
CHARTS = ("source_file string, file_modified timestamp, rank int, uri string, artist_names string, track_name string, source string, "
          "peak_rank int, previous_rank int, weeks_on_chart int, streams long")
CALLS = "endpoint string, request_key string, page_no int, attempt int, status int, body string, received_at timestamp"
TRACKS = ("id string, name string, popularity int, duration_ms long, explicit boolean, artists array<struct<id string, name string>>, "
          "album struct<id string, release_date string>, external_ids struct<isrc string>, fetched_at timestamp")


def line(rank, uri="lyre:track:a", names="Ann", streams=5, track="T"):
    return f'{rank},"{uri}","{names}","{track}",L,1,-1,1,{streams}'


def files(spark, **lines):
    """Downloads by name, '_' standing for '-' and '.csv' left out."""
    rows = [(k.replace("_", "-") + ".csv", "\r\n".join([HEADER, *v, ""])) for k, v in lines.items()]
    return spark.createDataFrame(rows, "file_name string, content string")


def call(endpoint, key, status, body=None, minute=0, attempt=1):
    return endpoint, key, 1, attempt, status, None if body is None else json.dumps(body), datetime(2026, 1, 1, 0, minute)


def chart_row(file, rank, uri, names="Ann", label="L", streams=5, day=1):
    return file, datetime(2026, 1, day), rank, uri, names, "T", label, 1, -1, 1, streams


LOOKUPS = [
    call("tracks", "a", 200, {"id": "a", "popularity": 1, "artists": [{"id": "x"}]}, 1),
    call("tracks", "a", 200, {"id": "a", "popularity": 7, "artists": [{"id": "y"}, {"id": ""}, {"id": "x"}, {"id": "y"}, {"id": None}],
                              "album": {"release_date": "2025-12"}, "external_ids": {"isrc": "I1"}}, 2),
    call("tracks", "b", 200, {"id": "c", "popularity": 3}, 1),  # the answer is about another track
    call("artists", "y", 200, {"id": "y", "name": "Y"}),
    call("audio-features", "a,b", 200, {"audio_features": [{"id": "a", "energy": 0.5, "tempo": 90.0}, None]}),
]


def test_weekly_rows_carry_what_lookups_know(spark, tmp_path):
    calls = spark.createDataFrame(LOOKUPS, CALLS)
    landed = files(spark, x_weekly_2026_01_01=[line(1), line(2, " lyre:track:b "), "3,,,T,L,1,-1,1,", line(4, "lyre:track:c"), "5,bad"],
                   y_weekly=[line(1)])
    out = {(r["source_file"][0], r["rank"]): r for r in enrichment.store_weekly(landed, calls, str(tmp_path), date(2026, 2, 5)).collect()}
    assert set(out) == {("x", 1), ("x", 2), ("x", 3), ("x", 4), ("y", 1)}
    a = out["x", 1]
    assert (a["track_found"], a["release_date"], a["isrc"], a["popularity"]) == (True, "2025-12", "I1", 7)
    assert (a["artist_ids"], a["artists_found"], a["energy"], a["tempo"], a["valence"]) == (["y", "x", "y"], 2, 0.5, 90.0, None)
    assert (out["x", 2]["track_id"], out["x", 2]["track_found"], out["x", 2]["artist_ids"]) == ("b", False, [])
    assert out["x", 3]["track_id"] is None and out["x", 3]["artists_found"] == 0
    assert out["x", 4]["track_found"] and out["x", 4]["artist_ids"] == []
    assert (out["x", 1]["chart_date"], out["y", 1]["chart_date"]) == (date(2026, 1, 1), date(2026, 2, 5))
    assert [(r["source_file"], r["line_no"]) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()] == [("x-weekly-2026-01-01.csv", 6)]


def test_weekly_rerun_replaces_only_its_files(spark, tmp_path):
    calls, out = spark.createDataFrame(LOOKUPS, CALLS), str(tmp_path)

    def stored():
        return {(r["source_file"], r["rank"], r["chart_date"]) for r in read.collect()}
    enrichment.store_weekly(files(spark, x=[line(1), "bad"], y=[line(1)], z_2026_01_01=[line(1), "bad"]), calls, out, date(2026, 2, 5))
    # Another fallback date moves the file; what it left under the old one goes, and so does a bad line that was mended.
    read = enrichment.store_weekly(files(spark, x=[line(1), line(2)]), calls, out, date(2026, 2, 12))
    assert stored() == {("x.csv", 1, date(2026, 2, 12)), ("x.csv", 2, date(2026, 2, 12)), ("y.csv", 1, date(2026, 2, 5)),
                        ("z-2026-01-01.csv", 1, date(2026, 1, 1))}
    assert {r["source_file"] for r in spark.read.parquet(out + "/quarantine").collect()} == {"z-2026-01-01.csv"}
    # A file that no longer gives any row leaves an empty date.
    read = enrichment.store_weekly(files(spark, z_2026_01_01=["bad"]), calls, out)
    assert "z-2026-01-01.csv" not in {k[0] for k in stored()} and len(stored()) == 3


def test_strict_run_stops_at_a_failed_artist_lookup(spark):
    fine = [call("artists", "x", 404), call("artists", "y", 429), call("tracks", "a", 500)]
    weekly.stop_at_failed_lookups(spark.createDataFrame(fine, CALLS), "artists")
    with pytest.raises(weekly.FailedLookups, match="z .status 500"):
        weekly.stop_at_failed_lookups(spark.createDataFrame([*fine, call("artists", "z", 500)], CALLS), "artists")


def plain_names(text, known):
    """Names of a text, trying every number of parts at each place."""
    parts, i = text.split(", "), 0
    while i < len(parts):
        fits = [n for n in range(1, len(parts) - i + 1) if ", ".join(parts[i:i + n]).strip().lower() in known]
        n = max(fits, default=1)
        name = ", ".join(parts[i:i + n]).strip()
        yield name, known.get(name.lower(), []) if fits else []
        i += n


def test_names_are_split_like_by_hand(spark):
    rng, words = random.Random(2), ["Ann", " bo", "C", "d ", "", "E,", "Ann "]
    artists = [(f"i{k}", ", ".join(rng.choices(words, k=rng.randint(1, 3)))) for k in range(25)] + [(None, "Bo"), ("", "C"), ("n", None)]
    known = {}
    for i, name in artists:
        if i and name is not None:
            known[name.strip().lower()] = sorted({*known.get(name.strip().lower(), []), i})
    texts = {", ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(200)}
    names = artist_names.catalog_names(spark.createDataFrame(artists, "id string, name string"))
    rows = artist_names.split_names(spark.createDataFrame([(t,) for t in texts], "artist_names string"), names).collect()
    want = {(t, pos, name, tuple(ids)) for t in texts for pos, (name, ids) in enumerate(plain_names(t, known))}
    assert {(r["artist_names"], r["pos"], r["name"], tuple(r["candidate_ids"])) for r in rows} == want and len(rows) == len(want)
    nobody = artist_names.split_names(spark.createDataFrame([("A, b",)], "artist_names string"), names.limit(0)).collect()
    assert [(r["pos"], r["name"], r["candidate_ids"]) for r in nobody] == [(0, "A", []), (1, "b", [])]


def test_only_texts_of_unknown_tracks_are_linked(spark):
    charts = spark.createDataFrame([chart_row("f", 1, "lyre:track:a", "Known"), chart_row("f", 2, "lyre:track:b", "Ann"), chart_row("f", 3, None, "Ann"),
                                    chart_row("f", 3, None, "Ann"), chart_row("f", 4, None, None)], CHARTS)
    tracks, artists = spark.sql("select 'a' id union all select null"), spark.sql("select 'x' id, 'ANN' name")
    rows = artist_names.artist_name_linking(charts, tracks, artists).select("artist_names", "pos", "name", "candidate_ids", "chart_rows").collect()
    assert [tuple(r) for r in rows] == [("Ann", 0, "Ann", ["x"], 3)]


def test_reconciliation_counts_lost_changed_and_extra_rows(spark):
    same = [line(1, " lyre:track:a"), "2,,,T,L,1,-1,1,"]
    raw = files(spark, same=[*same, same[0], ""], lost=[*same, line(3)], changed=[line(1, streams=6)], bad=[line(1), "1,2"], new=[line(1)], gone=[], partial=same)
    stored = [(f"{f}.csv", *r[1:]) for f, r in [
        ("same", chart_row("", 1, "lyre:track:a")), ("same", chart_row("", 1, "a")), ("same", chart_row("", 2, None, None, streams=None)),
        ("lost", chart_row("", 1, "a")), ("lost", chart_row("", 2, None, None, streams=None)), ("changed", chart_row("", 1, "a")),
        ("bad", chart_row("", 1, "a")), ("gone", chart_row("", 9, "a")), ("other", chart_row("", 1, "a"))]]
    raw = raw.where("file_name != 'partial.csv'").unionByName(raw.where("file_name = 'partial.csv'").withColumn("file_name", F.lit("p.csv.crdownload")))
    out = {r["file_name"][:-4]: tuple(r)[1:] for r in reconcile.compare_with_stored(raw, spark.createDataFrame(stored, CHARTS)).collect()}
    assert out == {"same": ("complete", 0, 2, 0, 0), "lost": ("different", 0, 2, 1, 0), "changed": ("different", 0, 0, 1, 1),
                   "bad": ("different", 1, 1, 0, 0), "new": ("not_ingested", 0, 0, 1, 0), "gone": ("different", 0, 0, 0, 1)}


def test_star_keys_stay_over_later_loads(spark, tmp_path):
    out = str(tmp_path)
    first = [chart_row("x-weekly-2026-01-01.csv", 1, "b", label="L1"), chart_row("x-weekly-2026-01-01.csv", 2, None, label="L2"),
             chart_row("x-weekly-2026-01-01.csv", 2, None, label="L2"), chart_row("x-weekly-2026-01-01 (1).csv", 1, "z", label="old", day=1)]
    later = [chart_row("x-weekly-2026-01-08.csv", 1, "a", label="L0"), chart_row("x-weekly-2026-01-08.csv", 2, "lyre:track:b", label="L1")]
    credit = [("x", "X"), ("x", "X"), ("", ""), (None, "N"), ("y", "Y")]
    tracks = spark.createDataFrame([("b", "Old", 1, 1, False, [], None, None, datetime(2026, 1, 1)),
                                    ("b", "B", 1, 1, False, credit, None, ("I",), datetime(2026, 1, 2))], TRACKS)

    def load(rows):
        warehouse.load_star(spark.createDataFrame(rows, CHARTS), tracks, out)
        facts = warehouse.charted_facts(*[spark.read.parquet(f"{out}/{t}") for t in ("facts", "tracks", "labels", "credits")])
        return {(str(r["chart_date"]), r["rank"]): r for r in facts.collect()}
    one = load([r for r in first if "(1)" not in r[0]])
    assert set(one) == {("2026-01-01", 1), ("2026-01-01", 2)}
    b = one["2026-01-01", 1]
    assert (b["track_id"], b["title"], b["isrc"], b["artists"], b["label"]) == ("b", "B", "I", 2, "L1")
    assert one["2026-01-01", 2]["track_key"] is None and one["2026-01-01", 2]["artists"] == 0
    two = load(later)
    assert len(two) == 4 and two["2026-01-01", 1] == b
    assert (two["2026-01-08", 2]["track_key"], two["2026-01-08", 2]["label_key"]) == (b["track_key"], b["label_key"])
    assert load(later) == two
    for table, key in (("tracks", "track_key"), ("labels", "label_key"), ("artists", "artist_key")):
        members = spark.read.parquet(f"{out}/{table}")
        assert members.count() == members.select(key).distinct().count() == {"tracks": 2, "labels": 3, "artists": 2}[table]


def test_gaps_name_the_reason(spark):
    charts = spark.createDataFrame([chart_row(f"x-weekly-2026-01-0{d}.csv", 1, t) for d, t in
                                    [(1, "whole"), (1, "deaf"), (2, "deaf"), (1, "new"), (1, "other"), (1, "gone"), (1, "spent"), (1, "failed")]]
                                   + [chart_row("undated.csv", 1, "new2")], CHARTS)
    names = "name popularity duration_ms explicit artists album external_ids fetched_at".split()
    tracks = spark.createDataFrame([("whole", *[None] * 3, False, [("x", ""), ("y", "")], None, None, datetime(2026, 1, 1))], TRACKS).select("id", *names)
    calls = spark.createDataFrame([
        call("tracks", "deaf", 200, {"id": "deaf", "artists": [{"id": "w"}, {"id": "x"}, {"id": "v"}, {"id": "w"}]}),
        call("tracks", "other", 500, minute=1), call("tracks", "other", 200, {"id": "else"}, 2), call("tracks", "gone", 404),
        *[call("tracks", "spent", 429, minute=n, attempt=n) for n in (1, 2, 3)], call("tracks", "failed", 401),
        call("artists", "q", 200, {"id": "y"}), call("artists", "w", 404)], CALLS)
    artists, features = spark.sql("select 'x' id"), spark.sql("select explode(array('whole', 'gone')) id")
    out = {r["track_id"]: tuple(r)[1:] for r in responses.enrichment_gaps(charts, tracks, artists, features, calls).collect()}
    day = date(2026, 1, 1)
    assert out == {"deaf": (date(2026, 1, 2), "known", ["v", "w"], False), "new": (day, "never_requested", [], False),
                   "other": (day, "other_id", [], False), "gone": (day, "not_found", [], True), "spent": (day, "exhausted", [], False),
                   "failed": (day, "error", [], False), "new2": (None, "never_requested", [], False)}


def test_names_of_landed_charts_are_whole(spark):
    """Joined again, the names of a text give the text, but for white space around them."""
    where = data_dir("sf0.01")
    rows = artist_names.artist_name_linking(*[read_table(spark, where, t) for t in ("chart_entries", "catalog_tracks", "catalog_artists")])
    again = rows.groupBy("artist_names").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "name"))), lambda x: x["name"]), ",").alias("joined"))
    bare = lambda c: F.regexp_replace(c, r"(?U)\s", "")
    assert again.count() > 0 and again.where(bare("joined") != bare("artist_names")).count() == 0
