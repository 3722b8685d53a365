"""DuckDB equivalents for the exact analytics jobs (used by the tests)."""

from chartloom.plans.sql_fragments import CURRENT, LATEST_TRACKS

_CREDITS = f"""{LATEST_TRACKS},
credits AS (SELECT DISTINCT id AS track_id, unnest(artists).id AS artist_id FROM latest_tracks),
usable AS (SELECT * FROM credits WHERE artist_id IS NOT NULL AND artist_id <> '')"""

ARTIST_COLLAB_PAIRS_SQL = f"""
WITH {CURRENT}, {_CREDITS},
ts AS (SELECT track_id, sum(streams) AS streams FROM current WHERE track_id IS NOT NULL GROUP BY ALL),
p AS (SELECT a.track_id, a.artist_id AS artist_a, b.artist_id AS artist_b
      FROM usable a JOIN usable b ON a.track_id = b.track_id AND a.artist_id < b.artist_id)
SELECT artist_a, artist_b, count(*)::INT AS tracks, sum(ts.streams) AS streams
FROM p JOIN ts USING (track_id) GROUP BY artist_a, artist_b
"""

HEAVY_HITTER_ARTISTS_SQL = f"""
WITH {CURRENT}, {_CREDITS},
m AS (SELECT *, strftime(chart_date, '%Y-%m') AS month FROM current),
tot AS (SELECT month, sum(streams) AS tot FROM m GROUP BY month),
per AS (SELECT month, artist_id, sum(streams) AS s FROM m JOIN usable USING (track_id) GROUP BY ALL)
SELECT month, artist_id, s / tot AS share FROM per JOIN tot USING (month) WHERE s / tot >= 0.01
"""
