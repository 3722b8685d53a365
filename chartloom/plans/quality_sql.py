"""DuckDB equivalents for the landing, validation and audit jobs (used by the tests)."""

from chartloom.plans.sql_fragments import CHART_COLS, LATEST_TRACKS, chart, chart_date, track_id, trimmed

LATEST_CHART_SNAPSHOT_SQL = f"""
WITH r AS (SELECT DISTINCT {chart()} AS chart, source_file, file_modified, {CHART_COLS} FROM chart_entries),
f AS (SELECT chart, arg_max(source_file, (file_modified, source_file)) AS sf,
             max(file_modified) AS fm FROM r GROUP BY chart)
SELECT r.* FROM r JOIN f ON r.chart = f.chart AND r.source_file = f.sf AND r.file_modified = f.fm
"""

WEEK_COVERAGE_SQL = f"""
WITH charts AS (SELECT DISTINCT {chart()} AS chart FROM chart_entries),
anchor AS (SELECT DATE '2026-12-31' - CAST((dayofweek(DATE '2026-12-31') - 4 + 7) % 7 AS INTEGER) AS a),
cal AS (SELECT (a - CAST(7 * k AS INTEGER))::DATE AS chart_date FROM anchor, range(52) t(k)),
landed AS (SELECT DISTINCT {chart()} AS chart, {chart_date()} AS chart_date FROM chart_entries),
g AS (SELECT c.chart, cal.chart_date, l.chart IS NOT NULL AS landed
      FROM charts c CROSS JOIN cal LEFT JOIN landed l ON l.chart = c.chart AND l.chart_date = cal.chart_date)
SELECT *, (count(*) FILTER (WHERE landed) OVER (PARTITION BY chart))::INT AS landed_weeks,
          (count(*) FILTER (WHERE NOT landed) OVER (PARTITION BY chart))::INT AS missing_weeks
FROM g
"""

LATE_CHART_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT {chart()} AS chart, {chart_date()} AS chart_date, source_file, file_modified
           FROM chart_entries WHERE {chart_date()} IS NOT NULL),
l AS (SELECT a.*, count(DISTINCT b.chart_date)::INT AS newer_weeks_before
      FROM f a JOIN f b ON a.chart = b.chart AND b.chart_date > a.chart_date AND b.file_modified < a.file_modified
      GROUP BY ALL)
SELECT chart, chart_date, source_file, file_modified,
       (CAST(file_modified AS DATE) - chart_date)::INT AS delay_days, newer_weeks_before FROM l
"""

DUPLICATE_DOWNLOADS_SQL = f"""
WITH r AS (SELECT *, {chart()} AS chart, {chart_date()} AS chart_date FROM chart_entries
           WHERE {chart_date()} IS NOT NULL),
d AS (SELECT DISTINCT * FROM r),
sig AS (SELECT chart, chart_date, source_file, file_modified,
               list((rank, {track_id()}, streams) ORDER BY rank, {track_id()}, streams) AS s
        FROM d GROUP BY ALL),
w AS (SELECT chart, chart_date, count(*)::INT AS files, list(DISTINCT source_file ORDER BY source_file) AS names,
             count(DISTINCT s) = 1 AS identical,
             arg_max(source_file, (file_modified, source_file)) AS kept_file
      FROM sig GROUP BY ALL),
nr AS (SELECT chart, chart_date, count(*) AS n FROM r GROUP BY ALL),
nd AS (SELECT chart, chart_date, count(*) AS n FROM d GROUP BY ALL),
rep AS (SELECT chart, chart_date, (nr.n - nd.n)::INT AS exact_repeats FROM nr JOIN nd USING (chart, chart_date))
SELECT w.chart, w.chart_date, files, exact_repeats, names, identical, kept_file
FROM w JOIN rep USING (chart, chart_date) WHERE files > 1 OR exact_repeats > 0
"""

_REASONS = "list_sort(list_filter([{}], lambda x: x IS NOT NULL))"


def _codes(pairs):
    return _REASONS.format(", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{code}' END"
                                     for code, cond in pairs))


CHART_ROW_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM chart_entries),
n AS (SELECT source_file, rank, count(*) AS k, min(streams) AS ms FROM d GROUP BY ALL),
j AS (SELECT d.*, n.k, p.ms AS prev_streams FROM d
      LEFT JOIN n ON n.source_file = d.source_file AND n.rank = d.rank
      LEFT JOIN n p ON p.source_file = d.source_file AND p.rank = d.rank - 1),
c AS (SELECT source_file, file_modified, rank, uri, {_codes([
    ("no_date", f"{chart_date()} IS NULL"),
    ("bad_rank", "NOT (rank BETWEEN 1 AND 200)"),
    ("dup_rank", "k > 1"),
    ("bad_uri", f"NOT coalesce(regexp_full_match({track_id()}, '[0-9A-Za-z]{{22}}'), false)"),
    ("bad_peak", "peak_rank < 1 OR peak_rank > rank"),
    ("bad_previous", "NOT (previous_rank = -1 OR previous_rank BETWEEN 1 AND 200)"),
    ("bad_weeks", "weeks_on_chart < 1 OR (weeks_on_chart = 1 AND previous_rank <> -1)"),
    ("no_streams", "streams IS NULL OR streams <= 0"),
    ("streams_order", "streams > prev_streams"),
    ("no_artists", f"artist_names IS NULL OR {trimmed('artist_names')} = ''"),
])} AS reasons FROM j)
SELECT * FROM c WHERE len(reasons) > 0
"""

CATALOG_VALIDATION_SQL = f"""
SELECT id, fetched_at, reasons FROM (
  SELECT id, fetched_at, {_codes([
    ("no_id", "id IS NULL OR id = ''"),
    ("bad_id", "NOT (id IS NULL OR id = '') AND NOT regexp_full_match(id, '[0-9A-Za-z]{22}')"),
    ("no_album", "album IS NULL"),
    ("no_isrc", "external_ids IS NULL OR external_ids.isrc IS NULL OR external_ids.isrc = ''"),
    ("no_credits", "artists IS NULL OR len(artists) = 0"),
    ("bad_credit", "list_bool_or([a.id IS NULL OR a.id = '' FOR a IN artists])"),
    ("bad_release", "album IS NOT NULL AND NOT coalesce(regexp_full_match(album.release_date, '\\d{4}(-\\d{2}(-\\d{2})?)?'), false)"),
    ("bad_popularity", "NOT (popularity BETWEEN 0 AND 100)"),
    ("bad_duration", "duration_ms IS NULL OR duration_ms <= 0"),
  ])} AS reasons FROM catalog_tracks)
WHERE len(reasons) > 0
"""

ISRC_DUPLICATES_SQL = f"""
WITH {LATEST_TRACKS},
k AS (SELECT id, upper({trimmed('external_ids.isrc')}) AS isrc, {trimmed('name')} AS name FROM latest_tracks)
SELECT isrc, count(DISTINCT id)::INT AS n_ids, list(DISTINCT id ORDER BY id) AS ids,
       list_sort(list_distinct(list(name))) AS names
FROM k WHERE isrc IS NOT NULL AND isrc <> '' GROUP BY isrc HAVING count(DISTINCT id) >= 2
"""

NEW_INBOX_FILES_SQL = f"""
SELECT file_name, modified,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'partial'
            WHEN file_name IN (SELECT source_file FROM chart_entries WHERE source_file IS NOT NULL) THEN 'seen'
            ELSE 'new' END AS status,
       {chart_date('file_name')} AS chart_date,
       len(list_filter(string_split(content, chr(13) || chr(10))[2:], lambda x: x <> ''))::INT AS data_lines
FROM inbox_files
"""

ENDPOINT_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
a AS (SELECT endpoint, CAST(received_at AS DATE) AS day, count(*) FILTER (WHERE attempt = 1) AS calls,
             count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS ok,
             count(*) FILTER (WHERE status = 429) AS rate_limited, count(*) FILTER (WHERE status = 404) AS not_found,
             count(*) FILTER (WHERE status = 401) AS auth,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
             count(*) FILTER (WHERE status IS NULL) AS timeouts
      FROM r GROUP BY ALL)
SELECT *, attempts - ok - rate_limited - not_found - auth - server_errors - timeouts AS other,
       CASE WHEN calls <> 0 THEN (attempts - calls) / calls END AS retry_rate
FROM a
"""

CHART_PREVIEW_SQL = """
SELECT source_file, file_modified, rank, track_name, streams FROM chart_entries
ORDER BY file_modified, source_file, rank LIMIT 10
"""
