"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from __future__ import annotations

from blotter.queries.cleaning_sql import deduplicate_sql
from blotter.queries.ingestion_sql import RESPONSE_RECORDS
from blotter.queries.loading_sql import CLEAN_FEED, KEYED_FEED, UPSERTED_VALUES
from blotter.schema import SOURCE_FIELDS

_RECORD_FIELDS = ", ".join(f"record ->> '{name}' AS {name}" for name in SOURCE_FIELDS)

STREAM_INGEST_PAGES = (
    f"SELECT * EXCLUDE (record), {_RECORD_FIELDS} FROM {RESPONSE_RECORDS}"
)

STREAM_CLEAN_INCIDENTS = f"SELECT * FROM {deduplicate_sql(KEYED_FEED, 'feed_seq')}"

STREAM_DASHBOARD_COUNTS = f"""
SELECT CAST(year(occur_date) AS INTEGER) AS year, boro, loc_of_occur_desc, count(*) AS incident_count
FROM ({UPSERTED_VALUES})
WHERE occur_date IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_INTAKE = f"""
SELECT published_date, boro, count(*) AS record_count, count(*) - count(delay) AS undated_count,
       count(*) FILTER (delay > 30) AS late_count, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT CAST(published_at AS DATE) AS published_date, boro, published_date - occur_date AS delay FROM {CLEAN_FEED})
GROUP BY published_date, boro
"""

STREAM_PRECINCT_BURSTS = f"""
WITH events AS (
    SELECT DISTINCT incident_key, precinct, occur_date + CAST(occur_time || ':00' AS TIME) AS moment
    FROM {KEYED_FEED} WHERE precinct IS NOT NULL AND moment IS NOT NULL
), pauses AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY precinct ORDER BY moment) + INTERVAL 120 MINUTE AS after_pause
    FROM events
), bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY precinct ORDER BY moment) AS burst FROM pauses
)
SELECT precinct, min(moment) AS first_at, max(moment) AS last_at, count(DISTINCT incident_key) AS incident_count
FROM bursts GROUP BY precinct, burst HAVING count(DISTINCT incident_key) > 1
"""
