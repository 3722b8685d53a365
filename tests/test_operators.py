"""Operators on small hand-built rows, including the odd cases."""

from __future__ import annotations

import datetime as dt

from chartloom.operators import  responses

CHART_SCHEMA = ("source_file string, file_modified timestamp, rank int, uri string, artist_names string, "
                "track_name string, source string, peak_rank int, previous_rank int, weeks_on_chart int, "
                "streams bigint")
TRACK_SCHEMA = ("id string, uri string, name string, duration_ms bigint, explicit boolean, popularity int, "
                "track_number int, disc_number int, preview_url string, "
                "artists array<struct<id:string,name:string>>, "
                "album struct<id:string,name:string,album_type:string,release_date:string>, "
                "external_ids struct<isrc:string>, external_urls struct<web:string>, "
                "available_markets array<string>, fetched_at timestamp")
ARTIST_SCHEMA = ("id string, uri string, name string, popularity int, genres array<string>, "
                 "followers struct<total:bigint>, images array<struct<url:string,height:int,width:int>>, "
                 "external_urls struct<web:string>, fetched_at timestamp")
T0 = dt.datetime(2026, 5, 30, 10, 0)


def _chart(spark, rows):
    return spark.createDataFrame(rows, CHART_SCHEMA)


def _row(rank, uri, f="regional-vn-weekly-2026-05-28.csv", t=T0, streams=100):
    return (f, t, rank, uri, "A", "Song", "Label", rank, -1, 1, streams)


def _track(tid, credits, fetched=T0, pop=50):
    return (tid, None, "n", 1000, False, pop, 1, 1, None, credits, None, None, None, None, fetched)


def test_feature_batches_of_five(spark):
    rows = [_row(i, f"lyre:track:id{i:02d}") for i in range(1, 13)] + [_row(13, None)]
    out = responses.feature_request_batches(_chart(spark, rows)).orderBy("batch_no").collect()
    assert [r.n_ids for r in out] == [5, 5, 2]
    assert ",".join(r.ids for r in out) == ",".join(f"id{i:02d}" for i in range(1, 13))


RESP_SCHEMA = ("endpoint string, request_key string, page_no int, attempt int, status int, body string, "
               "received_at timestamp")


def _attempts(spark, endpoint, statuses):
    return spark.createDataFrame([(endpoint, "k", 1, i + 1, s, None, T0 + dt.timedelta(seconds=i))
                                  for i, s in enumerate(statuses)], RESP_SCHEMA)


def test_retry_policies(spark):
    def outcome(endpoint, statuses):
        r = responses.request_outcomes(_attempts(spark, endpoint, statuses)).first()
        return r.outcome, r.deciding_attempt, r.attempts_seen
    assert outcome("tracks", [429, 429, 429, 200]) == ("exhausted", None, 3)
    assert outcome("search", [429, 429, 429, 200]) == ("ok", 4, 4)
    assert outcome("tracks", [429, 404]) == ("not_found", 2, 2)
    assert outcome("artists", [None]) == ("error", 1, 1)
    assert outcome("audio-features", [500, None, 200]) == ("ok", 3, 3)
    assert outcome("search", [500, 502, 429, None]) == ("exhausted", None, 4)


REQ_SCHEMA = ("query_no bigint, search_type string, market string, keyword string, track string, artist string, "
              "album string, year_from int, year_to int, genre string, isrc string, new_as_of date, "
              "max_popularity int, batch_size int, max_items int, submitted_at timestamp")


def _page(q, page, ids, nxt=True, total=500):
    import json
    items = [None if i is None else ({"id": i, "name": f"n{i}"} if i != "" else {"id": ""}) for i in ids]
    body = {"tracks": {"items": items, "next": "more" if nxt else None, "total": total}}
    return ("search", str(q), page, 1, 200, json.dumps(body), T0 + dt.timedelta(minutes=q * 10 + page))


def _req(q, cap=200):
    return (q, "track", None, None, None, None, None, None, None, None, None, None, None, 50, cap, T0)
