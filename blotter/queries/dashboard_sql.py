"""The dashboard queries in DuckDB SQL."""

from __future__ import annotations

from blotter.queries.cleaning_sql import title_case_sql

JOINED_TABLES = "incidents LEFT JOIN locations USING (location_id)"

_IS_SELECTED = (
    "occur_date IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL"
)
_IS_GEOCODED = "NOT isnan(latitude) AND NOT isnan(longitude)"
_MONTHS = "(SELECT strftime(make_date(2024, n, 1), '%b') AS month_name, n FROM range(1, 13) numbers(n))"
WEEKDAYS = "(SELECT dayname(make_date(2024, 1, n)) AS day_of_week, n FROM range(1, 8) numbers(n))"


def analysis_view_sql(relation: str) -> str:
    """Build the analysis view SQL from a relation of incidents joined to their locations."""
    return f"""(
        SELECT incident_key, occur_date, occur_time, CAST(year(occur_date) AS INTEGER) AS year, month,
               strftime(occur_date, '%b') AS month_name, dayname(occur_date) AS day_of_week, hour,
               boro, precinct, loc_of_occur_desc, loc_classfctn_desc, location_desc, latitude, longitude
        FROM {relation})"""


VIEW = analysis_view_sql(JOINED_TABLES)
SELECTED = f"(SELECT * FROM {VIEW} WHERE {_IS_SELECTED})"


def _count_by_sql(column: str, relation: str = SELECTED) -> str:
    return f"(SELECT {column}, count(*) AS incident_count FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column})"


def _top_n_sql(column: str, limit: int, relation: str = SELECTED) -> str:
    return f"(SELECT * FROM {_count_by_sql(column, relation)} ORDER BY incident_count DESC, {column} LIMIT {limit})"


def _kpis_sql(relation: str) -> str:
    return f"""
        SELECT count(*) AS incident_count, count(DISTINCT boro) AS borough_count,
               count(DISTINCT precinct) AS precinct_count,
               coalesce((SELECT printf('%02d:00', hour) FROM {_top_n_sql("hour", 1, relation)}), 'N/A') AS peak_hour,
               coalesce((SELECT month_name FROM {_top_n_sql("month_name", 1, relation)}), 'N/A') AS peak_month
        FROM {relation}"""


def _charts_sql(relation: str) -> str:
    return f"""
        SELECT 'year' AS chart, CAST(year AS VARCHAR) AS label, incident_count FROM {_count_by_sql("year", relation)}
        UNION ALL SELECT 'borough', * FROM {_count_by_sql("boro", relation)}
        UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), incident_count FROM {_count_by_sql("hour", relation)}
        UNION ALL SELECT 'location_type', * FROM {_count_by_sql("loc_of_occur_desc", relation)}
        UNION ALL SELECT 'month', month_name, incident_count
                  FROM {_MONTHS} LEFT JOIN {_count_by_sql("month_name", relation)} USING (month_name)
        UNION ALL SELECT 'weekday', day_of_week, incident_count
                  FROM {WEEKDAYS} LEFT JOIN {_count_by_sql("day_of_week", relation)} USING (day_of_week)
        UNION ALL SELECT 'class', * FROM {_top_n_sql("loc_classfctn_desc", 8, relation)}
        UNION ALL SELECT 'precinct', 'Precinct ' || precinct, incident_count FROM {_top_n_sql("precinct", 15, relation)}"""


def report_sql(relation: str) -> str:
    """Build the dashboard report SQL from a relation of incidents joined to their locations."""
    aggregations = {
        "incidents": "count(*)",
        "boroughs": "count(DISTINCT boro)",
        "precincts": "count(DISTINCT precinct)",
    }
    totals_sql = " ".join(
        f"UNION ALL SELECT '{panel}', '{label}', {agg_expr} FROM {cte_name}"
        for panel, cte_name in (("dataset", "everything"), ("kpi", "chosen"))
        for label, agg_expr in aggregations.items()
    )
    return f"""
        WITH everything AS MATERIALIZED {analysis_view_sql(relation)}, chosen AS (SELECT * FROM everything WHERE {_IS_SELECTED})
        SELECT chart AS panel, label, incident_count AS amount FROM ({_charts_sql("chosen")})
        {totals_sql}
        UNION ALL SELECT 'kpi', 'map_points', least(count(*), 5000) FROM chosen WHERE {_IS_GEOCODED}
        UNION ALL SELECT 'peak_hour', coalesce(max(printf('%02d:00', hour)), 'N/A'), max(incident_count)
                  FROM {_top_n_sql("hour", 1, "chosen")}
        UNION ALL SELECT 'peak_month', coalesce(max(month_name), 'N/A'), max(incident_count)
                  FROM {_top_n_sql("month_name", 1, "chosen")}"""


ANALYSIS_VIEW = f"SELECT * FROM {VIEW}"

FILTER_SELECTION = f"""
SELECT * FROM {VIEW} WHERE year BETWEEN 2015 AND 2020 AND boro = 'Brooklyn' AND loc_of_occur_desc = 'Inside'
"""

GEOCODED_POINTS = f"""
SELECT incident_key, occur_date, boro, loc_classfctn_desc, latitude, longitude FROM {SELECTED} WHERE {_IS_GEOCODED}
"""

FACET_VALUES = f"""
WITH options AS (
    SELECT 'year' AS facet, year AS number, CAST(year AS VARCHAR) AS option_value, CAST(year AS VARCHAR) AS label
    FROM {VIEW} WHERE year IS NOT NULL
    UNION SELECT 'borough', 1, boro, boro FROM {VIEW} WHERE boro IS NOT NULL
    UNION SELECT 'location_type', 1, loc_of_occur_desc,
                 CASE loc_of_occur_desc WHEN 'Inside' THEN 'Indoors' WHEN 'Outside' THEN 'Outdoors'
                      ELSE loc_of_occur_desc END
          FROM {VIEW} WHERE loc_of_occur_desc IS NOT NULL
    UNION SELECT unnest(['borough', 'location_type']), 0, NULL, 'All'
)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY number, option_value) AS INTEGER) AS sort_order,
       option_value, label
FROM options
"""

DATASET_SUMMARY = f"""
SELECT count(*) AS record_count, count(DISTINCT boro) AS borough_count, count(DISTINCT precinct) AS precinct_count,
       min(year) AS first_year, max(year) AS last_year
FROM {VIEW}
"""

KPI_CARDS = _kpis_sql(SELECTED)

COUNT_BY_YEAR = f"SELECT * FROM {_count_by_sql('year')}"

COUNT_BY_HOUR = f"SELECT * FROM {_count_by_sql('hour')}"

COUNT_BY_BOROUGH = f"""
SELECT boro, CAST(row_number() OVER (ORDER BY incident_count DESC, boro) AS INTEGER) AS sort_order, incident_count,
       incident_count / sum(incident_count) OVER () AS share
FROM {_count_by_sql("boro")}
"""

COUNT_BY_MONTH = f"""
SELECT month_name, CAST(n AS INTEGER) AS sort_order, incident_count
FROM {_MONTHS} LEFT JOIN {_count_by_sql("month_name")} USING (month_name)
"""

COUNT_BY_WEEKDAY = f"""
SELECT day_of_week, CAST(n AS INTEGER) AS sort_order, incident_count
FROM {WEEKDAYS} LEFT JOIN {_count_by_sql("day_of_week")} USING (day_of_week)
"""

SHARE_INDOOR_OUTDOOR = f"""
SELECT loc_of_occur_desc,
       CASE title WHEN 'Inside' THEN 'Indoors' WHEN 'Outside' THEN 'Outdoors' ELSE title END AS label,
       incident_count, incident_count / sum(incident_count) OVER () AS share
FROM (SELECT *, {title_case_sql("loc_of_occur_desc")} AS title FROM {_count_by_sql("loc_of_occur_desc")})
"""

TOP_LOCATION_CLASSES = f"""
SELECT loc_classfctn_desc,
       CAST(row_number() OVER (ORDER BY incident_count, loc_classfctn_desc) AS INTEGER) AS sort_order, incident_count
FROM {_top_n_sql("loc_classfctn_desc", 8)}
"""

TOP_PRECINCTS = f"""
SELECT precinct, 'Precinct ' || precinct AS label,
       CAST(row_number() OVER (ORDER BY incident_count, precinct) AS INTEGER) AS sort_order, incident_count
FROM {_top_n_sql("precinct", 15)}
"""

DASHBOARD_REPORT = report_sql(JOINED_TABLES)

DASHBOARD_CUBE = f"""
WITH hours AS (
    SELECT year, boro, loc_of_occur_desc, hour, count(*) AS incidents
    FROM {SELECTED} WHERE hour IS NOT NULL GROUP BY hour, CUBE (year, boro, loc_of_occur_desc)
), cells AS (
    SELECT year, boro, loc_of_occur_desc, count(*) AS incident_count, count(DISTINCT precinct) AS precinct_count
    FROM {SELECTED} GROUP BY CUBE (year, boro, loc_of_occur_desc) HAVING count(*) > 0
)
SELECT *, (SELECT first(hour ORDER BY incidents DESC, hour) FROM hours
           WHERE hours.year IS NOT DISTINCT FROM cells.year AND hours.boro IS NOT DISTINCT FROM cells.boro
             AND hours.loc_of_occur_desc IS NOT DISTINCT FROM cells.loc_of_occur_desc) AS peak_hour
FROM cells
"""

_MATCHES = f"""(
    SELECT selection_id, chosen.* FROM selections saved JOIN {SELECTED} chosen
      ON (year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)
     AND saved.boro IN ('All', chosen.boro)
     AND (location_label = 'All' OR loc_of_occur_desc =
          CASE location_label WHEN 'Indoors' THEN 'Inside' WHEN 'Outdoors' THEN 'Outside' ELSE location_label END))"""


def _count_by_selection_sql(column: str, limit: int | None = None) -> str:
    qualify_clause = f"QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY count(*) DESC, {column}) <= {limit}"
    return f"""(
        SELECT selection_id, {column}, count(*) AS incident_count FROM matches WHERE {column} IS NOT NULL
        GROUP BY selection_id, {column} {qualify_clause if limit else ""})"""


SELECTION_KPIS = f"""
WITH matches AS MATERIALIZED {_MATCHES}, totals AS (
    SELECT selection_id, count(incident_key) AS incident_count, count(DISTINCT matches.boro) AS borough_count,
           count(DISTINCT precinct) AS precinct_count
    FROM selections LEFT JOIN matches USING (selection_id) GROUP BY selection_id
)
SELECT totals.*, coalesce(printf('%02d:00', hour), 'N/A') AS peak_hour, coalesce(month_name, 'N/A') AS peak_month
FROM totals
LEFT JOIN {_count_by_selection_sql("hour", 1)} USING (selection_id)
LEFT JOIN {_count_by_selection_sql("month_name", 1)} USING (selection_id)
"""

SELECTION_CHARTS = f"""
WITH matches AS MATERIALIZED {_MATCHES}
SELECT selection_id, 'year' AS chart, CAST(year AS VARCHAR) AS label, incident_count FROM {_count_by_selection_sql("year")}
UNION ALL SELECT selection_id, 'borough', boro, incident_count FROM {_count_by_selection_sql("boro")}
UNION ALL SELECT selection_id, 'hour', CAST(hour AS VARCHAR), incident_count FROM {_count_by_selection_sql("hour")}
UNION ALL SELECT selection_id, 'location_type', loc_of_occur_desc, incident_count
          FROM {_count_by_selection_sql("loc_of_occur_desc")}
UNION ALL SELECT selection_id, 'month', month_name, incident_count
          FROM (FROM selections, {_MONTHS}) LEFT JOIN {_count_by_selection_sql("month_name")} USING (selection_id, month_name)
UNION ALL SELECT selection_id, 'weekday', day_of_week, incident_count
          FROM (FROM selections, {WEEKDAYS}) LEFT JOIN {_count_by_selection_sql("day_of_week")} USING (selection_id, day_of_week)
UNION ALL SELECT selection_id, 'class', loc_classfctn_desc, incident_count
          FROM {_count_by_selection_sql("loc_classfctn_desc", 8)}
UNION ALL SELECT selection_id, 'precinct', 'Precinct ' || precinct, incident_count FROM {_count_by_selection_sql("precinct", 15)}
"""
