"""DuckDB equivalents for the chart trend jobs (used by the tests)."""

from chartloom.plans.sql_fragments import CURRENT, LATEST_ARTISTS, LATEST_TRACKS, MERGED_FEATURES

DEBUTS_AND_REENTRIES_SQL = f"""
WITH {CURRENT}
SELECT chart, chart_date, count(*)::INT AS entries,
       count(*) FILTER (WHERE previous_rank = -1 AND weeks_on_chart = 1)::INT AS debuts,
       count(*) FILTER (WHERE previous_rank = -1 AND weeks_on_chart <> 1)::INT AS re_entries,
       min(rank) FILTER (WHERE previous_rank = -1 AND weeks_on_chart = 1) AS best_debut_rank,
       arg_min(track_name, rank) FILTER (WHERE previous_rank = -1 AND weeks_on_chart = 1) AS best_debut_track
FROM current GROUP BY chart, chart_date
"""

CHART_MOVERS_SQL = f"""
WITH {CURRENT},
m AS (SELECT *, previous_rank - rank AS move FROM current WHERE previous_rank > 0),
d AS (SELECT *, CASE WHEN move > 0 THEN 'up' ELSE 'down' END AS direction FROM m WHERE move <> 0),
p AS (SELECT *, row_number() OVER (PARTITION BY chart, chart_date, direction
                                   ORDER BY abs(move) DESC, rank)::INT AS position FROM d)
SELECT chart, chart_date, direction, position, rank, previous_rank, move, track_name
FROM p WHERE position <= 5
"""

LABEL_SHARE_SQL = f"""
WITH {CURRENT},
l AS (SELECT chart, chart_date, source AS label, count(*)::INT AS entries,
             coalesce(sum(streams), 0)::BIGINT AS streams FROM current GROUP BY ALL)
SELECT *, CASE WHEN sum(streams) OVER (PARTITION BY chart, chart_date) <> 0
               THEN streams / sum(streams) OVER (PARTITION BY chart, chart_date) END AS share
FROM l
"""

LABEL_CONCENTRATION_SQL = f"""
WITH s AS ({LABEL_SHARE_SQL})
SELECT chart, chart_date, count(*)::INT AS labels, 10000 * sum(share * share) AS hhi,
       arg_min(label, (-share, label)) AS top_label, max(share) AS top_share
FROM s WHERE share IS NOT NULL GROUP BY chart, chart_date
"""

_ROW_CREDITS = f"""{LATEST_TRACKS},
credits AS (SELECT DISTINCT id AS track_id, unnest(artists).id AS artist_id FROM latest_tracks),
usable AS (SELECT * FROM credits WHERE artist_id IS NOT NULL AND artist_id <> '')"""

ARTIST_STREAM_TOTALS_SQL = f"""
WITH {CURRENT}, {_ROW_CREDITS},
per AS (SELECT chart, chart_date, artist_id, count(*)::INT AS tracks, sum(streams) AS streams
        FROM current c JOIN usable u USING (track_id) GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY chart, chart_date ORDER BY streams DESC NULLS LAST)::INT AS artist_rank
FROM per
"""

TRACK_CHART_RUNS_SQL = f"""
WITH {CURRENT},
w AS (SELECT chart, track_id, chart_date, min(rank) AS rank, sum(streams) AS streams
      FROM current WHERE track_id IS NOT NULL GROUP BY ALL),
f AS (SELECT *, lag(chart_date) OVER (PARTITION BY chart, track_id ORDER BY chart_date) AS prev FROM w)
SELECT chart, track_id, min(chart_date) AS first_date, max(chart_date) AS last_date,
       count(*)::INT AS weeks,
       count(*) FILTER (WHERE prev IS NULL OR chart_date - prev <> 7)::INT AS runs,
       min(rank) AS best_rank, sum(streams) AS total_streams
FROM f GROUP BY chart, track_id
"""

CROSS_CHART_SPREAD_SQL = f"""
WITH {CURRENT},
pc AS (SELECT track_id, chart, min(chart_date) AS d FROM current WHERE track_id IS NOT NULL GROUP BY ALL),
t AS (SELECT track_id, count(*)::INT AS charts, min(d) AS first_date, max(d) AS last_first FROM pc GROUP BY track_id)
SELECT t.track_id, t.charts, t.first_date,
       (SELECT list(chart ORDER BY chart) FROM pc WHERE pc.track_id = t.track_id AND pc.d = t.first_date) AS first_charts,
       (t.last_first - t.first_date)::INT AS days_to_last_chart
FROM t
"""

CHART_OVERLAP_SQL = f"""
WITH {CURRENT},
s AS (SELECT DISTINCT chart, chart_date, track_id FROM current WHERE track_id IS NOT NULL),
n AS (SELECT chart, chart_date, count(*) AS k FROM s GROUP BY ALL),
sh AS (SELECT a.chart_date, a.chart AS chart_a, b.chart AS chart_b, count(*)::INT AS shared
       FROM s a JOIN s b ON a.chart_date = b.chart_date AND a.track_id = b.track_id AND a.chart < b.chart
       GROUP BY ALL)
SELECT sh.chart_date, chart_a, chart_b, shared, shared / (na.k + nb.k - shared) AS jaccard
FROM sh JOIN n na ON na.chart = chart_a AND na.chart_date = sh.chart_date
        JOIN n nb ON nb.chart = chart_b AND nb.chart_date = sh.chart_date
"""

WEEKLY_TURNOVER_SQL = f"""
WITH {CURRENT},
wk AS (SELECT DISTINCT chart, chart_date FROM current),
s AS (SELECT DISTINCT chart, chart_date, track_id FROM current WHERE track_id IS NOT NULL),
x AS (SELECT w.chart, w.chart_date,
       (SELECT count(*) FROM s WHERE s.chart = w.chart AND s.chart_date = w.chart_date)::INT AS tracks,
       (SELECT count(*) FROM s WHERE s.chart = w.chart AND s.chart_date = w.chart_date AND s.track_id NOT IN
          (SELECT track_id FROM s p WHERE p.chart = w.chart AND p.chart_date = w.chart_date - 7))::INT AS entered,
       (SELECT count(*) FROM s p WHERE p.chart = w.chart AND p.chart_date = w.chart_date - 7 AND p.track_id NOT IN
          (SELECT track_id FROM s WHERE s.chart = w.chart AND s.chart_date = w.chart_date))::INT AS dropped
      FROM wk w WHERE EXISTS (SELECT 1 FROM wk p WHERE p.chart = w.chart AND p.chart_date = w.chart_date - 7))
SELECT *, CASE WHEN tracks > 0 THEN entered / tracks END AS turnover FROM x
"""

YEAR_END_CHART_SQL = f"""
WITH {CURRENT},
y AS (SELECT chart, year(chart_date) AS year, track_id, sum(streams) AS year_streams,
             count(DISTINCT chart_date)::INT AS weeks, min(rank) AS best_rank,
             arg_max(track_name, (chart_date, -rank)) AS track_name
      FROM current WHERE track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY chart, year
                                   ORDER BY year_streams DESC NULLS LAST, best_rank, track_id)::INT AS position FROM y)
SELECT chart, year, position, track_id, track_name, year_streams, weeks, best_rank FROM r WHERE position <= 100
"""

NUMBER_ONE_RUNS_SQL = f"""
WITH {CURRENT},
t AS (SELECT chart, chart_date, track_id, streams FROM current WHERE rank = 1 AND track_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(chart_date) OVER w IS NULL OR chart_date - lag(chart_date) OVER w <> 7
                      OR lag(track_id) OVER w <> track_id THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY chart ORDER BY chart_date)),
g AS (SELECT *, sum(st) OVER (PARTITION BY chart ORDER BY chart_date ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT chart, any_value(track_id) AS track_id, min(chart_date) AS start_date, max(chart_date) AS end_date,
       count(*)::INT AS weeks, sum(streams) AS run_streams
FROM g GROUP BY chart, run
"""

STREAMS_MOVING_AVERAGE_SQL = f"""
WITH {CURRENT},
c AS (SELECT * FROM current WHERE track_id IS NOT NULL)
SELECT a.chart, a.chart_date, a.track_id, a.rank, a.streams,
       count(DISTINCT b.chart_date)::INT AS weeks_present,
       coalesce(sum(b.streams), 0) / 4.0 AS avg_4w
FROM c a JOIN c b ON a.chart = b.chart AND a.track_id = b.track_id
  AND b.chart_date IN (a.chart_date, a.chart_date - 7, a.chart_date - 14, a.chart_date - 21)
GROUP BY a.chart, a.chart_date, a.track_id, a.rank, a.streams, a.source_file, a.file_modified
"""

RELEASE_TO_DEBUT_LAG_SQL = f"""
WITH {CURRENT}, {LATEST_TRACKS},
f AS (SELECT track_id, min(chart_date) AS first_chart_date FROM current WHERE track_id IS NOT NULL GROUP BY ALL),
r AS (SELECT f.track_id, f.first_chart_date,
             (SELECT min(rank) FROM current c WHERE c.track_id = f.track_id AND c.chart_date = f.first_chart_date) AS first_rank
      FROM f),
t AS (SELECT id, CAST(try_strptime(album.release_date, '%Y-%m-%d') AS DATE) AS release_date
      FROM latest_tracks WHERE regexp_full_match(album.release_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}'))
SELECT r.track_id, t.release_date, r.first_chart_date, (r.first_chart_date - t.release_date)::INT AS lag_days,
       r.first_rank
FROM r JOIN t ON r.track_id = t.id WHERE t.release_date IS NOT NULL
"""

_PROFILE = ("danceability", "energy", "valence", "acousticness", "speechiness", "tempo", "loudness")

FEATURE_WEEKLY_PROFILE_SQL = f"""
WITH {CURRENT}, {MERGED_FEATURES},
j AS (SELECT c.chart, c.chart_date, c.streams, f.id IS NOT NULL AS has, {', '.join('f.' + x for x in _PROFILE)}
      FROM current c LEFT JOIN merged_features f ON c.track_id = f.id),
a AS (SELECT chart, chart_date,
       {', '.join(f"sum(streams * {x}) FILTER (WHERE {x} IS NOT NULL) / nullif(sum(streams::DOUBLE) FILTER (WHERE {x} IS NOT NULL AND streams IS NOT NULL), 0) AS {x}" for x in _PROFILE)},
       coalesce(sum(streams) FILTER (WHERE has), 0) / sum(streams) AS covered_share,
       sum(streams) AS tot
      FROM j GROUP BY ALL)
SELECT chart, chart_date, {', '.join(_PROFILE)}, covered_share FROM a WHERE tot > 0
"""

GENRE_WEEKLY_SHARE_SQL = f"""
WITH {CURRENT}, {_ROW_CREDITS}, {LATEST_ARTISTS},
tg AS (SELECT DISTINCT u.track_id, g.genre FROM usable u
       JOIN (SELECT id, unnest(genres) AS genre FROM latest_artists) g ON u.artist_id = g.id),
per AS (SELECT chart, chart_date, genre, count(*)::INT AS tracks, sum(streams) AS streams
        FROM current c JOIN tg USING (track_id) GROUP BY ALL),
tot AS (SELECT chart, chart_date, sum(streams) AS tot FROM current GROUP BY ALL)
SELECT per.*, CASE WHEN tot <> 0 THEN streams / tot END AS share FROM per JOIN tot USING (chart, chart_date)
"""

CHART_WEEK_SUMMARY_SQL = f"""
WITH {CURRENT}, {LATEST_TRACKS},
j AS (SELECT c.*, t.id IS NOT NULL AS found, t.explicit, t.duration_ms
      FROM current c LEFT JOIN latest_tracks t ON c.track_id = t.id)
SELECT chart, chart_date, count(*)::INT AS entries, sum(streams) AS total_streams,
       count(DISTINCT source)::INT AS labels, count(*) FILTER (WHERE found)::INT AS found,
       CASE WHEN sum(streams) FILTER (WHERE found) <> 0
            THEN coalesce(sum(streams) FILTER (WHERE found AND explicit), 0) / sum(streams) FILTER (WHERE found) END AS explicit_share,
       avg(duration_ms) FILTER (WHERE found) AS mean_duration_ms
FROM j GROUP BY chart, chart_date
"""

CHART_HISTORY_REBUILD_SQL = f"""
WITH {CURRENT},
d AS (SELECT a.chart, a.chart_date, a.rank, a.track_id, a.peak_rank, a.previous_rank, a.weeks_on_chart,
        (SELECT min(b.rank) FROM current b WHERE b.chart = a.chart AND b.track_id = a.track_id
           AND b.chart_date <= a.chart_date) AS derived_peak_rank,
        CASE WHEN a.track_id IS NOT NULL THEN coalesce((SELECT min(b.rank) FROM current b WHERE b.chart = a.chart
           AND b.track_id = a.track_id AND b.chart_date = a.chart_date - 7), -1) END AS derived_previous_rank,
        CASE WHEN a.track_id IS NOT NULL THEN (SELECT count(DISTINCT b.chart_date) FROM current b WHERE b.chart = a.chart
           AND b.track_id = a.track_id AND b.chart_date <= a.chart_date) END::INT AS derived_weeks
      FROM current a)
SELECT *, coalesce(derived_peak_rank = peak_rank AND derived_previous_rank = previous_rank
                   AND derived_weeks = weeks_on_chart, false) AS agrees FROM d
"""
