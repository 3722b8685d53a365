"""DuckDB equivalents for the search-collection jobs (used by the tests)."""


def _field(path: str, typ: str, default: str, item: str = "item") -> str:
    """Typed value; an absent key gives the default, a JSON null stays null."""
    return (f"(CASE WHEN json_extract({item}, '{path}') IS NULL THEN {default} "
            f"ELSE TRY_CAST(json_extract_string({item}, '{path}') AS {typ}) END)")


def _joined(path: str, field: str | None, item: str = "item") -> str:
    sub = f"{path}[*].{field}" if field else f"{path}[*]"
    return (f"(CASE WHEN json_extract({item}, '{path}') IS NULL THEN '' "
            f"WHEN json_type(json_extract({item}, '{path}')) = 'NULL' THEN NULL "
            f"ELSE coalesce(list_aggr(json_extract_string({item}, '{sub}'), 'string_agg', ', '), '') END)")


def _image(item: str = "item") -> str:
    return f"coalesce(json_extract_string({item}, '$.images[0].url'), '')"


TRACK_FLAT = f"""{_field('$.id', 'VARCHAR', "''")} AS track_id,
  {_field('$.name', 'VARCHAR', "''")} AS track_name,
  {_joined('$.artists', 'name')} AS artists,
  {_joined('$.artists', 'id')} AS artist_ids,
  {_field('$.album.name', 'VARCHAR', "''")} AS album_name,
  {_field('$.album.id', 'VARCHAR', "''")} AS album_id,
  {_field('$.album.album_type', 'VARCHAR', "''")} AS album_type,
  {_field('$.album.release_date', 'VARCHAR', "''")} AS release_date,
  {_field('$.duration_ms', 'BIGINT', '0')} AS duration_ms,
  CAST(printf('%.1f', CAST({_field('$.duration_ms', 'BIGINT', '0')} AS DOUBLE) / 1000.0::DOUBLE) AS DOUBLE) AS duration_s,
  {_field('$.popularity', 'INTEGER', '0')} AS popularity,
  {_field('$.explicit', 'BOOLEAN', 'false')} AS explicit,
  {_field('$.track_number', 'INTEGER', '0')} AS track_number,
  {_field('$.disc_number', 'INTEGER', '0')} AS disc_number,
  {_field('$.external_ids.isrc', 'VARCHAR', "''")} AS isrc,
  {_field('$.external_urls.web', 'VARCHAR', "''")} AS web_url,
  {_field('$.preview_url', 'VARCHAR', "''")} AS preview_url,
  {_field('$.uri', 'VARCHAR', "''")} AS uri"""

ARTIST_FLAT = f"""{_field('$.id', 'VARCHAR', "''")} AS artist_id,
  {_field('$.name', 'VARCHAR', "''")} AS artist_name,
  {_joined('$.genres', None)} AS genres,
  {_field('$.followers.total', 'BIGINT', '0')} AS followers,
  {_field('$.popularity', 'INTEGER', '0')} AS popularity,
  {_field('$.external_urls.web', 'VARCHAR', "''")} AS web_url,
  {_image()} AS image_url,
  {_field('$.uri', 'VARCHAR', "''")} AS uri"""

ALBUM_FLAT = f"""{_field('$.id', 'VARCHAR', "''")} AS album_id,
  {_field('$.name', 'VARCHAR', "''")} AS album_name,
  {_field('$.album_type', 'VARCHAR', "''")} AS album_type,
  {_joined('$.artists', 'name')} AS artists,
  {_field('$.release_date', 'VARCHAR', "''")} AS release_date,
  {_field('$.total_tracks', 'INTEGER', '0')} AS total_tracks,
  {_field('$.external_urls.web', 'VARCHAR', "''")} AS web_url,
  {_image()} AS image_url,
  {_field('$.uri', 'VARCHAR', "''")} AS uri"""


def _flatten(key: str, flat: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'search' AND status = 200),
b AS (SELECT CAST(request_key AS BIGINT) AS query_no, page_no, body FROM r
      WHERE json_valid(body) AND json_extract(body, '$.{key}') IS NOT NULL),
i AS (SELECT query_no, page_no, pos, json_extract(items, '$[' || pos || ']') AS item FROM (
        SELECT query_no, page_no, items, unnest(range(json_array_length(items)::BIGINT)) AS pos FROM (
          SELECT query_no, page_no, json_extract(body, '$.{key}.items') AS items FROM b)
        WHERE json_type(items) = 'ARRAY'))
SELECT query_no, page_no, pos::INT AS pos, {flat}
FROM i WHERE json_type(item) <> 'NULL'
"""


FLATTEN_SEARCH_TRACKS_SQL = _flatten("tracks", TRACK_FLAT)
FLATTEN_SEARCH_ARTISTS_SQL = _flatten("artists", ARTIST_FLAT)
FLATTEN_SEARCH_ALBUMS_SQL = _flatten("albums", ALBUM_FLAT)

# Kept pages per request with their envelope facts.
_KEPT = """
r AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'search'),
ok AS (SELECT request_key, page_no, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key, page_no ORDER BY attempt, received_at) AS rn
  FROM r WHERE status = 200 AND attempt <= 4) WHERE rn = 1),
pg AS (SELECT q.query_no, q.search_type, q.max_items, ok.page_no,
       CASE WHEN json_valid(ok.body) THEN
         CASE q.search_type WHEN 'track' THEN json_extract(ok.body, '$.tracks')
                            WHEN 'artist' THEN json_extract(ok.body, '$.artists')
                            WHEN 'album' THEN json_extract(ok.body, '$.albums') END END AS env
       FROM ok JOIN search_requests q ON CAST(ok.request_key AS BIGINT) = q.query_no),
pg2 AS (SELECT *, json_extract(env, '$.items') AS items,
        CASE WHEN json_type(json_extract(env, '$.items')) = 'ARRAY'
             THEN json_array_length(json_extract(env, '$.items')) ELSE 0 END AS n_items,
        json_extract_string(env, '$.next') AS next,
        TRY_CAST(json_extract_string(env, '$.total') AS INTEGER) AS total FROM pg),
pg3 AS (SELECT *, row_number() OVER (PARTITION BY query_no ORDER BY page_no) AS seq,
        max(CASE WHEN next IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY query_no ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended,
        sum(n_items) OVER (PARTITION BY query_no ORDER BY page_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS read_before FROM pg2),
kept AS (SELECT * FROM pg3 WHERE page_no = seq AND coalesce(ended, 0) = 0
         AND coalesce(read_before, 0) < max_items)"""

_KEPT_TRACK_ITEMS = _KEPT + """,
items AS (SELECT query_no, page_no, pos, json_extract(items, '$[' || pos || ']') AS item FROM (
  SELECT query_no, page_no, items, unnest(range(n_items::BIGINT)) AS pos FROM kept WHERE search_type = 'track')),
usable AS (SELECT *, json_extract_string(item, '$.id') AS _id FROM items
           WHERE json_type(item) <> 'NULL' AND json_extract_string(item, '$.id') <> '')"""

SEARCH_COLLECTION_SQL = f"""
WITH {_KEPT_TRACK_ITEMS},
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY query_no, page_no, pos) AS rn
                         FROM usable) WHERE rn = 1)
SELECT query_no, page_no, pos::INT AS pos, {TRACK_FLAT} FROM first
"""

DEDUPE_REPORT_SQL = f"""
WITH {_KEPT_TRACK_ITEMS},
fetched AS (SELECT query_no, count(*) AS fetched FROM items GROUP BY query_no),
first AS (SELECT query_no, count(*) AS new FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY query_no, page_no, pos) AS rn FROM usable)
  WHERE rn = 1 GROUP BY query_no),
per AS (SELECT q.query_no, coalesce(f.fetched, 0)::BIGINT AS fetched, coalesce(n.new, 0)::BIGINT AS new
        FROM search_requests q LEFT JOIN fetched f USING (query_no) LEFT JOIN first n USING (query_no)
        WHERE q.search_type = 'track')
SELECT query_no, fetched, new, fetched - new AS duplicates,
       sum(new) OVER (ORDER BY query_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_unique
FROM per
"""

SEARCH_TRACK_SUMMARY_SQL = f"""
WITH c AS ({SEARCH_COLLECTION_SQL})
SELECT count(*) AS tracks, avg(popularity) AS mean_popularity, max(popularity) AS max_popularity,
       avg(duration_s) AS mean_duration_s FROM c
"""

SEARCH_TOP_TRACKS_SQL = f"""
WITH c AS ({SEARCH_COLLECTION_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST, query_no, page_no, pos)::INT AS position,
         track_id, track_name, artists, popularity, release_date FROM c)
WHERE position <= 10
"""

SEARCH_RUN_REPORT_SQL = f"""
WITH {_KEPT},
stats AS (SELECT CAST(request_key AS BIGINT) AS query_no, min(received_at) AS start_time,
                 max(received_at) AS end_time, count(*) FILTER (WHERE status = 429)::INT AS retries,
                 list({{'page_no': page_no, 'status': status}} ORDER BY page_no, attempt, received_at)
                   FILTER (WHERE status IS NOT NULL AND status NOT IN (200, 401, 429)) AS errors
          FROM r GROUP BY 1),
pages AS (SELECT query_no, count(*)::INT AS batches, sum(n_items)::BIGINT AS total_collected,
                 arg_max_null(total, page_no) AS total_on_service FROM kept GROUP BY query_no)
SELECT q.query_no, q.search_type, q.market, s.start_time, s.end_time,
       coalesce(p.batches, 0) AS batches, coalesce(s.retries, 0) AS retries,
       coalesce(s.errors, []) AS errors, coalesce(p.total_collected, 0) AS total_collected,
       p.total_on_service
FROM search_requests q LEFT JOIN stats s USING (query_no) LEFT JOIN pages p USING (query_no)
"""

MULTI_TYPE_SUMMARY_SQL = f"""
WITH {_KEPT},
per AS (SELECT query_no, sum(n_items) AS collected, arg_max_null(total, page_no) AS available
        FROM kept GROUP BY query_no)
SELECT q.search_type, count(*) AS requests, coalesce(sum(p.collected), 0)::BIGINT AS collected,
       coalesce(sum(p.available), 0)::BIGINT AS available
FROM search_requests q LEFT JOIN per p USING (query_no) GROUP BY q.search_type
"""

PAGE_PROGRESS_SQL = f"""
WITH {_KEPT},
p AS (SELECT query_no, page_no, n_items::INT AS items,
             sum(n_items) OVER (PARTITION BY query_no ORDER BY page_no
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_items,
             least(total, max_items)::INT AS target FROM kept)
SELECT query_no, page_no, items, running_items, target,
       CASE WHEN target = 0 THEN 100.0 ELSE running_items * 100.0 / target END AS progress_pct,
       ceil(target / 50.0)::INT AS pages_expected
FROM p
"""


def _merged(search_type: str, flat: str) -> str:
    return f"""
WITH {_KEPT},
items AS (SELECT query_no, page_no, pos, json_extract(items, '$[' || pos || ']') AS item FROM (
  SELECT query_no, page_no, items, unnest(range(n_items::BIGINT)) AS pos FROM kept
  WHERE search_type = '{search_type}')),
usable AS (SELECT *, json_extract_string(item, '$.id') AS _id FROM items
           WHERE json_type(item) <> 'NULL' AND json_extract_string(item, '$.id') <> ''),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY query_no, page_no, pos) AS rn
                         FROM usable) WHERE rn = 1)
SELECT query_no, page_no, pos::INT AS pos, {flat} FROM first
"""


SEARCH_ARTIST_COLLECTION_SQL = _merged("artist", ARTIST_FLAT)
SEARCH_ALBUM_COLLECTION_SQL = _merged("album", ALBUM_FLAT)
