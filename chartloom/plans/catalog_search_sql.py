"""DuckDB equivalents for catalogue search (brute force over all request-track pairs)."""

from chartloom.plans.sql_fragments import LATEST_ARTISTS, LATEST_TRACKS, trimmed

CATALOG_SEARCH_SQL = f"""
WITH {LATEST_TRACKS}, {LATEST_ARTISTS},
g AS (SELECT t.id, list(DISTINCT lower(gen)) AS genres_l
      FROM latest_tracks t, unnest(list_distinct([a.id FOR a IN t.artists])) AS u(aid)
      JOIN latest_artists la ON la.id = u.aid, unnest(la.genres) AS gg(gen) GROUP BY t.id),
f AS (SELECT t.id AS track_id, t.name, t.popularity, lower(t.name) AS name_l, lower(t.album.name) AS album_l,
             [lower(a.name) FOR a IN t.artists] AS artists_l, lower(t.external_ids.isrc) AS isrc_l,
             TRY_CAST(substr(t.album.release_date, 1, 4) AS INTEGER) AS year_i,
             CASE WHEN regexp_full_match(t.album.release_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                  THEN TRY_CAST(t.album.release_date AS DATE) END AS release_day,
             [lower(m) FOR m IN t.available_markets] AS markets_l, coalesce(g.genres_l, []) AS genres_l
      FROM latest_tracks t LEFT JOIN g ON g.id = t.id),
q AS (SELECT query_no, lower({trimmed('keyword')}) AS keyword, lower({trimmed('track')}) AS track,
             lower({trimmed('artist')}) AS artist, lower({trimmed('album')}) AS album,
             year_from AS y_lo, coalesce(year_to, year_from) AS y_hi, lower({trimmed('genre')}) AS genre,
             lower({trimmed('isrc')}) AS isrc, lower({trimmed('market')}) AS market, new_as_of, max_popularity
      FROM search_requests WHERE search_type = 'track'),
m AS (SELECT q.query_no, f.* FROM q CROSS JOIN f WHERE
        (q.keyword IS NULL OR coalesce(contains(f.name_l, q.keyword), false) OR coalesce(contains(f.album_l, q.keyword), false)
           OR coalesce(list_bool_or([coalesce(contains(x, q.keyword), false) FOR x IN f.artists_l]), false))
    AND (q.track IS NULL OR coalesce(contains(f.name_l, q.track), false))
    AND (q.artist IS NULL OR coalesce(list_bool_or([coalesce(contains(x, q.artist), false) FOR x IN f.artists_l]), false))
    AND (q.album IS NULL OR coalesce(contains(f.album_l, q.album), false))
    AND ((q.y_lo IS NULL AND q.y_hi IS NULL) OR coalesce((q.y_lo IS NULL OR f.year_i >= q.y_lo) AND (q.y_hi IS NULL OR f.year_i <= q.y_hi), false))
    AND (q.genre IS NULL OR coalesce(list_contains(f.genres_l, q.genre), false))
    AND (q.isrc IS NULL OR coalesce(f.isrc_l = q.isrc, false))
    AND (q.market IS NULL OR coalesce(list_contains(f.markets_l, q.market), false))
    AND (q.new_as_of IS NULL OR coalesce(q.new_as_of - f.release_day BETWEEN 0 AND 13, false))
    AND (q.max_popularity IS NULL OR coalesce(f.popularity <= q.max_popularity, false)))
SELECT query_no, row_number() OVER (PARTITION BY query_no ORDER BY popularity DESC NULLS LAST, track_id)::INT AS rank,
       track_id, name, popularity FROM m
"""

CATALOG_SEARCH_PAGES_SQL = f"""
WITH r AS ({CATALOG_SEARCH_SQL}),
j AS (SELECT r.*, s.batch_size, s.max_items, ((rank - 1) // s.batch_size)::INT AS page_no
      FROM r JOIN search_requests s USING (query_no)),
k AS (SELECT *, page_no * batch_size AS off,
             least(batch_size, max_items - page_no * batch_size) AS lim,
             (page_no - 1) * batch_size + least(batch_size, max_items - (page_no - 1) * batch_size) AS prev_end
      FROM j)
SELECT query_no, page_no, off::INT AS "offset", (rank - 1 - off)::INT AS pos, rank, track_id
FROM k WHERE off < max_items AND (page_no = 0 OR prev_end < 1000) AND rank - 1 - off < lim
"""
