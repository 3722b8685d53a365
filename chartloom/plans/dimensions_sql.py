"""DuckDB equivalents for the stored dimensions (used by the tests)."""

from chartloom.plans.sql_fragments import ARTIST_JSON, TRACK_JSON, decoded

TRACK_DIMENSION_UPSERT_SQL = f"""
WITH u AS (
  SELECT id, name, popularity, duration_ms, explicit, album.id AS album_id, album.release_date AS release_date,
         external_ids.isrc AS isrc, [a.id FOR a IN artists] AS artist_ids, fetched_at AS updated_at,
         'catalog' AS source, NULL::VARCHAR AS request_key
  FROM catalog_tracks WHERE id IS NOT NULL AND id <> ''
  UNION ALL
  SELECT doc.id, doc.name, doc.popularity, doc.duration_ms, doc.explicit, doc.album.id, doc.album.release_date,
         doc.external_ids.isrc, [a.id FOR a IN doc.artists], received_at, 'lookup', request_key
  FROM ({decoded('tracks', TRACK_JSON)}))
SELECT id, name, popularity, duration_ms, explicit, album_id, release_date, isrc, artist_ids, updated_at, source
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source = 'lookup' DESC,
                                   request_key DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
"""

ARTIST_FOLLOWER_HISTORY_SQL = f"""
WITH every AS (
  SELECT id AS artist_id, fetched_at AS time, popularity, followers.total AS followers
  FROM catalog_artists WHERE id IS NOT NULL AND id <> ''
  UNION ALL
  SELECT doc.id, received_at, doc.popularity, doc.followers.total FROM ({decoded('artists', ARTIST_JSON)})),
o AS (SELECT * FROM every QUALIFY row_number() OVER (
        PARTITION BY artist_id, time ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST) = 1),
s AS (SELECT *, lag(popularity) OVER w AS pp, lag(followers) OVER w AS pf, row_number() OVER w AS rn
      FROM o WINDOW w AS (PARTITION BY artist_id ORDER BY time)),
k AS (SELECT * FROM s WHERE rn = 1 OR NOT (pp IS NOT DISTINCT FROM popularity AND pf IS NOT DISTINCT FROM followers))
SELECT artist_id, time AS valid_from,
       lead(time) OVER (PARTITION BY artist_id ORDER BY time) AS valid_to,
       popularity, followers,
       lead(time) OVER (PARTITION BY artist_id ORDER BY time) IS NULL AS is_current
FROM k
"""
