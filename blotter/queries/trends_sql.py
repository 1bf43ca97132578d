"""DuckDB SQL equivalents of the trend queries."""

from __future__ import annotations

from blotter.queries.dashboard_sql import SELECTED, VIEW, WEEKDAYS

WEEKDAY_HOUR_GRID = f"""
WITH kept AS (SELECT * FROM {SELECTED} WHERE hour BETWEEN 0 AND 23),
     grid AS (SELECT DISTINCT boro, weekdays.day_of_week, CAST(hours.hour AS INTEGER) AS hour
              FROM (SELECT DISTINCT boro FROM kept), {WEEKDAYS} weekdays, range(24) hours(hour))
SELECT boro, day_of_week, hour, count(incident_key) AS incident_count,
       count(incident_key) / sum(count(incident_key)) OVER (PARTITION BY boro) AS share
FROM grid LEFT JOIN kept USING (boro, day_of_week, hour) GROUP BY boro, day_of_week, hour
"""

BOROUGH_YEAR_TREND = f"""
WITH grid AS (
    FROM (SELECT DISTINCT boro FROM {SELECTED}),
         (SELECT CAST(unnest(generate_series(min(year), max(year))) AS INTEGER) AS year FROM {SELECTED})
), counts AS (
    SELECT boro, year, count(incident_key) AS incident_count
    FROM grid LEFT JOIN {SELECTED} USING (boro, year) GROUP BY boro, year
)
SELECT *, incident_count / nullif(sum(incident_count) OVER (PARTITION BY year), 0) AS year_share,
       lag(incident_count) OVER by_year AS previous_count,
       (incident_count - previous_count) / nullif(previous_count, 0) AS relative_change,
       CAST(sum(incident_count) OVER by_year AS BIGINT) AS running_count
FROM counts WINDOW by_year AS (PARTITION BY boro ORDER BY year)
"""

PRECINCT_ROLLING_COUNTS = f"""
WITH days AS (SELECT DISTINCT precinct, occur_date FROM {VIEW}),
     ages AS (SELECT days.*, days.occur_date - others.occur_date AS age
              FROM days JOIN {VIEW} others USING (precinct) WHERE age BETWEEN 0 AND 55)
SELECT precinct, occur_date, count(*) FILTER (age = 0) AS day_count, count(*) FILTER (age < 7) AS last_7_days,
       count(*) FILTER (age < 28) AS last_28_days, count(*) FILTER (age >= 28) AS prior_28_days
FROM ages GROUP BY precinct, occur_date
"""

PRECINCT_YEAR_RANKS = f"""
WITH ranks AS (
    SELECT year, precinct, count(*) AS incident_count,
           CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, precinct) AS INTEGER) AS year_rank
    FROM {SELECTED} WHERE precinct IS NOT NULL GROUP BY year, precinct
), classes AS (
    SELECT year, precinct, loc_classfctn_desc AS top_class
    FROM {SELECTED} WHERE loc_classfctn_desc IS NOT NULL GROUP BY year, precinct, loc_classfctn_desc
    QUALIFY row_number() OVER (PARTITION BY year, precinct ORDER BY count(*) DESC, loc_classfctn_desc) = 1
)
SELECT * FROM ranks
LEFT JOIN (SELECT year + 1 AS year, precinct, year_rank AS previous_rank FROM ranks) USING (year, precinct)
LEFT JOIN classes USING (year, precinct)
WHERE year_rank <= 15
"""
