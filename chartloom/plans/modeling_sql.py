"""DuckDB equivalent for the debut feature table (used by the tests)."""

from chartloom.plans.sql_fragments import CURRENT, LATEST_ARTISTS, LATEST_TRACKS

DEBUT_FEATURE_TABLE_SQL = f"""
WITH {CURRENT}, {LATEST_TRACKS}, {LATEST_ARTISTS},
f AS (SELECT id, max(energy) AS energy, max(danceability) AS danceability, max(valence) AS valence
      FROM audio_features WHERE id IS NOT NULL GROUP BY id),
d AS (SELECT * FROM current WHERE track_id IS NOT NULL AND previous_rank = -1 AND weeks_on_chart = 1),
tops AS (SELECT DISTINCT chart, track_id, chart_date FROM current WHERE track_id IS NOT NULL AND rank <= 10)
SELECT d.chart, d.chart_date, d.track_id, d.rank AS debut_rank, d.streams AS debut_streams,
       t.explicit, t.duration_ms, f.energy, f.danceability, f.valence, a.followers.total AS lead_followers,
       d.source AS label,
       EXISTS (SELECT 1 FROM tops x WHERE x.chart = d.chart AND x.track_id = d.track_id
               AND x.chart_date - d.chart_date BETWEEN 0 AND 56) AS hit
FROM d LEFT JOIN latest_tracks t ON t.id = d.track_id
       LEFT JOIN f ON f.id = d.track_id
       LEFT JOIN latest_artists a ON a.id = t.artists[1].id
"""
