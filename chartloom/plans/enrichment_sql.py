"""DuckDB equivalents for the enrichment jobs (used by the tests)."""

from chartloom.plans.sql_fragments import (ARTIST_JSON, CHART_COLS, DATED, FEATURE_COLS,
                                           FEATURES_JSON, LATEST_ARTISTS, LATEST_TRACKS,
                                           MERGED_FEATURES, TRACK_JSON, decoded, track_id)

_FAN_OUT = """
found AS (SELECT r.*, t.artists FROM r JOIN t ON r.track_id = t.id),
credits AS (
  SELECT * EXCLUDE (artists, i), i AS credit_pos, artists[i + 1].id AS artist_id,
         artists[i + 1].name AS artist_name_from_track, true AS track_found
  FROM (SELECT *, unnest(range(len(artists))) AS i FROM found)
  WHERE artists[i + 1].id IS NOT NULL AND artists[i + 1].id <> ''),
missing AS (
  SELECT r.*, -1 AS credit_pos, '' AS artist_id, '' AS artist_name_from_track, false AS track_found
  FROM r LEFT JOIN t ON r.track_id = t.id WHERE t.id IS NULL),
fan AS (SELECT * FROM credits UNION ALL BY NAME SELECT * FROM missing)"""

ARTIST_CREDITS_SQL = f"""
WITH {DATED}, {LATEST_TRACKS}, {LATEST_ARTISTS},
r AS (SELECT source_file, rank, chart_date, uri, artist_names, track_name, source, peak_rank,
             previous_rank, weeks_on_chart, streams, track_id FROM dated),
t AS (SELECT id, artists FROM latest_tracks),
{_FAN_OUT}
SELECT f.source_file, f.rank, f.chart_date, f.uri, f.artist_names, f.track_name, f.source,
       f.peak_rank, f.previous_rank, f.weeks_on_chart, f.streams, f.track_id, f.credit_pos,
       f.artist_id, f.artist_name_from_track, f.track_found, a.id IS NOT NULL AS artist_found,
       a.name AS artist_name, a.popularity AS artist_popularity,
       a.followers.total AS artist_followers, f.chart_date AS fetched_at
FROM fan f LEFT JOIN latest_artists a ON f.artist_id = a.id
"""

CHART_FEATURES_SQL = f"""
WITH {DATED}, {MERGED_FEATURES}
SELECT d.source_file, d.rank, d.chart_date, d.track_id, d.artist_names, d.track_name, d.source,
       d.peak_rank, d.previous_rank, d.weeks_on_chart, d.streams, f.*
FROM dated d JOIN merged_features f ON d.track_id = f.id
"""

TRACK_INFO_SQL = f"""
WITH {DATED},
req AS (SELECT DISTINCT chart_date, track_id AS requested_id FROM dated WHERE track_id IS NOT NULL),
docs AS (SELECT request_key, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, attempt DESC) rn
  FROM ({decoded('tracks', TRACK_JSON)})) WHERE rn = 1)
SELECT chart_date, requested_id, doc.uri AS uri, doc.id AS track_id, doc.duration_ms AS duration_ms,
       doc.explicit AS explicit, doc.external_ids.isrc AS isrc, doc.album.album_type AS album_type,
       doc.album.release_date AS album_release_date, doc.album.name AS album_name,
       chart_date AS fetched_at
FROM req JOIN docs ON req.requested_id = docs.request_key
"""

_BY_BODY_ID = """SELECT doc.* FROM (
  SELECT *, row_number() OVER (PARTITION BY doc.id ORDER BY received_at DESC, request_key DESC) rn
  FROM ({src})) WHERE rn = 1"""

LOOKUP_ARTIST_CREDITS_SQL = f"""
WITH {DATED},
r AS (SELECT source_file, rank, chart_date, track_id, streams FROM dated),
t AS ({_BY_BODY_ID.format(src=decoded('tracks', TRACK_JSON))}),
la AS ({_BY_BODY_ID.format(src=decoded('artists', ARTIST_JSON))}),
{_FAN_OUT}
SELECT f.source_file, f.rank, f.chart_date, f.track_id, f.credit_pos, f.artist_id,
       f.artist_name_from_track, f.track_found, la.id IS NOT NULL AS artist_found,
       la.name AS artist_name, la.popularity AS artist_popularity,
       la.followers.total AS artist_followers, f.streams
FROM fan f LEFT JOIN la ON f.artist_id = la.id
"""

_FEATURE_RECORDS = f"""SELECT request_key, received_at, i AS pos, rec.* FROM (
  SELECT request_key, received_at, i, recs[i + 1] AS rec FROM (
    SELECT request_key, received_at, recs, unnest(range(len(recs))) AS i FROM (
      SELECT DISTINCT request_key, received_at, attempt,
             (CASE WHEN json_valid(body) THEN from_json(body, '{FEATURES_JSON}') END).audio_features AS recs
      FROM api_responses WHERE endpoint = 'audio-features' AND status = 200)))
  WHERE rec IS NOT NULL AND rec.id IS NOT NULL AND rec.id <> ''"""

RESPONSE_FEATURES_SQL = f"SELECT request_key, received_at, pos, id, {FEATURE_COLS} FROM ({_FEATURE_RECORDS})"

RESPONSE_CHART_FEATURES_SQL = f"""
WITH {DATED},
recs AS ({_FEATURE_RECORDS}),
best AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, request_key DESC, pos) rn
  FROM recs) WHERE rn = 1)
SELECT d.source_file, d.rank, d.chart_date, d.track_id, d.streams, b.id, {', '.join('b.' + c.strip() for c in FEATURE_COLS.split(','))}
FROM dated d JOIN best b ON d.track_id = b.id
"""

TRACKS_TO_FETCH_SQL = f"""
WITH {DATED}
SELECT chart_date, track_id, min(rank) AS first_rank, count(DISTINCT chart)::INT AS charts
FROM dated WHERE track_id IS NOT NULL GROUP BY chart_date, track_id
"""

ARTISTS_TO_FETCH_SQL = f"""
WITH {LATEST_TRACKS},
charted AS (SELECT DISTINCT {track_id()} AS track_id FROM chart_entries WHERE {track_id()} IS NOT NULL),
credits AS (SELECT DISTINCT t.id AS track_id, unnest(t.artists).id AS artist_id
            FROM latest_tracks t JOIN charted c ON t.id = c.track_id)
SELECT artist_id, count(DISTINCT track_id) AS tracks,
       artist_id IN (SELECT id FROM catalog_artists WHERE id IS NOT NULL) AS known
FROM credits WHERE artist_id IS NOT NULL AND artist_id <> '' GROUP BY artist_id
"""

TRACK_ID_FORMS_SQL = f"""
SELECT uri, {track_id()} AS normalized, string_split(uri, ':')[-1] AS last_segment,
       {track_id()} = string_split(uri, ':')[-1] AS agree, count(*) AS rows
FROM chart_entries WHERE uri IS NOT NULL GROUP BY uri
"""

REQUEST_OUTCOMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (
        PARTITION BY endpoint, request_key, page_no ORDER BY received_at, attempt
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS call_no FROM r),
c2 AS (SELECT *, row_number() OVER (PARTITION BY endpoint, request_key, page_no, call_no
                                    ORDER BY received_at, attempt) AS seq,
              min(received_at) OVER (PARTITION BY endpoint, request_key, page_no, call_no) AS started_at
       FROM c WHERE call_no > 0),
p AS (SELECT *, CASE endpoint WHEN 'search' THEN 4 WHEN 'tracks' THEN 3 WHEN 'artists' THEN 3
                              WHEN 'audio-features' THEN 3 ELSE 1 END AS lim,
             CASE WHEN endpoint IN ('audio-features', 'search') THEN (status IS NULL OR status <> 200)
                  ELSE coalesce(status = 429, false) END AS retried FROM c2),
w AS (SELECT * FROM p WHERE seq <= lim),
d AS (SELECT endpoint, request_key, page_no, started_at,
             min(CASE WHEN NOT retried THEN seq END) AS first_dec, count(*) AS walked
      FROM w GROUP BY ALL)
SELECT d.endpoint, d.request_key, d.page_no, d.started_at,
       CASE WHEN first_dec IS NULL THEN 'exhausted' WHEN w.status = 200 THEN 'ok'
            WHEN w.status = 404 THEN 'not_found' ELSE 'error' END AS outcome,
       w.attempt AS deciding_attempt, w.status AS status,
       coalesce(first_dec, walked)::INT AS attempts_seen
FROM d LEFT JOIN w ON w.endpoint = d.endpoint AND w.request_key = d.request_key
  AND w.page_no = d.page_no AND w.started_at = d.started_at AND w.seq = d.first_dec
"""

RESOLVED_TRACK_DOCS_SQL = f"""
SELECT doc.id AS id, request_key, received_at, doc.name AS name, doc.popularity AS popularity,
       doc.duration_ms AS duration_ms, doc.album.id AS album_id,
       coalesce([a.id FOR a IN doc.artists], []::VARCHAR[]) AS artist_ids
FROM (SELECT *, row_number() OVER (PARTITION BY doc.id ORDER BY received_at DESC, request_key DESC) rn
      FROM ({decoded('tracks', TRACK_JSON)})) WHERE rn = 1
"""

FEATURE_REQUEST_BATCHES_SQL = f"""
WITH r AS (SELECT DISTINCT source_file, file_modified, {CHART_COLS} FROM chart_entries),
n AS (SELECT source_file, rank, file_modified, {track_id()} AS track_id FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY rank, file_modified) - 1 AS n
      FROM n WHERE track_id IS NOT NULL)
SELECT source_file, (n // 5)::INT AS batch_no, string_agg(track_id, ',' ORDER BY n) AS ids,
       count(*)::INT AS n_ids
FROM k GROUP BY source_file, n // 5
"""
