"""DuckDB SQL fragments shared by the DuckDB equivalents used in tests.

The DuckDB equivalents state each job's result independently of Spark, over
the landed tables registered as views under their own names.
"""

# Unicode white space (the White_Space property), as an RE2 character class.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trimmed(expr: str) -> str:
    """DuckDB expression trimming Unicode white space from ``expr``."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def track_id(expr: str = "uri") -> str:
    """DuckDB expression normalising a track reference to its bare id."""
    t = trimmed(expr)
    return (f"(CASE WHEN starts_with({t}, 'lyre:track:') THEN string_split({t}, ':')[-1] "
            f"WHEN contains({t}, 'open.lyre.example/track/') THEN "
            f"split_part(split_part(string_split({t}, '/track/')[-1], '?', 1), '/', 1) "
            f"ELSE {t} END)")


def chart_date(expr: str = "source_file") -> str:
    """DuckDB expression for the first YYYY-MM-DD date in a file name."""
    return (f"CAST(try_strptime(nullif(regexp_extract({expr}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), ''), "
            f"'%Y-%m-%d') AS DATE)")


def chart(expr: str = "source_file") -> str:
    """DuckDB expression for the chart name (file name before '-weekly')."""
    return f"split_part({expr}, '-weekly', 1)"


CHART_COLS = ("rank, uri, artist_names, track_name, source, peak_rank, previous_rank, "
              "weeks_on_chart, streams")

# Dated rows: a chart date in the file name, exact repeats once.
DATED = f"""dated AS (
  SELECT DISTINCT source_file, file_modified, {CHART_COLS},
         {chart()} AS chart, {chart_date()} AS chart_date, {track_id()} AS track_id
  FROM chart_entries WHERE {chart_date()} IS NOT NULL)"""

# Current rows: per chart-week only the newest file.
CURRENT = DATED + """,
current AS (
  SELECT * EXCLUDE (fr) FROM (
    SELECT *, dense_rank() OVER (PARTITION BY chart, chart_date
                                 ORDER BY file_modified DESC, source_file DESC) AS fr
    FROM dated) WHERE fr = 1)"""

LATEST_TRACKS = """latest_tracks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
                                 popularity DESC NULLS LAST) AS rn
    FROM catalog_tracks WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)"""

LATEST_ARTISTS = """latest_artists AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
                                 followers.total DESC NULLS LAST) AS rn
    FROM catalog_artists WHERE id IS NOT NULL AND id <> '') WHERE rn = 1)"""

FEATURE_COLS = ("danceability, energy, speechiness, acousticness, instrumentalness, liveness, "
                "valence, loudness, tempo, key, mode, time_signature, duration_ms")

MERGED_FEATURES = "merged_features AS (SELECT id, " + ", ".join(
    f"max({c.strip()}) AS {c.strip()}" for c in FEATURE_COLS.split(",")) + \
    " FROM audio_features WHERE id IS NOT NULL GROUP BY id)"

TRACK_JSON = ('{"id":"VARCHAR","uri":"VARCHAR","name":"VARCHAR","duration_ms":"BIGINT",'
              '"explicit":"BOOLEAN","popularity":"INTEGER",'
              '"artists":[{"id":"VARCHAR","name":"VARCHAR"}],'
              '"album":{"id":"VARCHAR","name":"VARCHAR","album_type":"VARCHAR","release_date":"VARCHAR"},'
              '"external_ids":{"isrc":"VARCHAR"}}')
ARTIST_JSON = ('{"id":"VARCHAR","name":"VARCHAR","popularity":"INTEGER",'
               '"followers":{"total":"BIGINT"}}')
FEATURES_JSON = ('{"audio_features":[{"id":"VARCHAR","danceability":"DOUBLE","energy":"DOUBLE",'
                 '"speechiness":"DOUBLE","acousticness":"DOUBLE","instrumentalness":"DOUBLE",'
                 '"liveness":"DOUBLE","valence":"DOUBLE","loudness":"DOUBLE","tempo":"DOUBLE",'
                 '"key":"INTEGER","mode":"INTEGER","time_signature":"INTEGER","duration_ms":"BIGINT"}]}')


def decoded(endpoint: str, spec: str) -> str:
    """Successful responses of an endpoint with the body decoded and a non-empty id."""
    return f"""SELECT * FROM (
      SELECT request_key, attempt, received_at,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                  THEN from_json(body, '{spec}') END AS doc
      FROM api_responses WHERE endpoint = '{endpoint}' AND status = 200)
    WHERE doc.id IS NOT NULL AND doc.id <> ''"""
