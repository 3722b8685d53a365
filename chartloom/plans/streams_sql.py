"""DuckDB equivalents for the streaming jobs: once drained, each stream
must store exactly what the corresponding batch computation gives."""

from chartloom.plans.enrichment_sql import ARTIST_CREDITS_SQL, REQUEST_OUTCOMES_SQL
from chartloom.plans.sql_fragments import chart, chart_date

ENRICHMENT_STREAM_SQL = ARTIST_CREDITS_SQL

RESPONSE_OUTCOME_STREAM_SQL = REQUEST_OUTCOMES_SQL

CHART_STREAM_WEEKLY_TOTALS_SQL = f"""
WITH r AS (SELECT DISTINCT *, {chart()} AS chart, {chart_date()} AS chart_date FROM chart_entries
           WHERE {chart_date()} IS NOT NULL),
k AS (SELECT chart, chart_date, arg_max(source_file, (file_modified, source_file)) AS source_file,
             max(file_modified) AS fm FROM r GROUP BY ALL)
SELECT k.chart, k.chart_date, k.source_file, count(*)::INT AS entries, sum(streams) AS total_streams,
       count(*) FILTER (WHERE streams IS NULL)::INT AS null_streams
FROM k JOIN r ON r.chart = k.chart AND r.chart_date = k.chart_date AND r.source_file = k.source_file
  AND r.file_modified = k.fm
GROUP BY ALL
"""
