"""DuckDB reference SQL for the data quality checks on the warehouse tables."""

from __future__ import annotations

from blotter.queries.loading_sql import CLEAN_FEED


def _duplicate_keys_sql(column: str, table: str) -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"


_VIOLATIONS = {
    "incident_key_null": "incidents WHERE incident_key IS NULL",
    "location_id_null": "locations WHERE location_id IS NULL",
    "incident_key_repeated": _duplicate_keys_sql("incident_key", "incidents"),
    "location_id_repeated": _duplicate_keys_sql("location_id", "locations"),
    "location_missing": "incidents ANTI JOIN locations USING (location_id) WHERE location_id IS NOT NULL",
    "incident_unlocated": "incidents WHERE location_id IS NULL",
    "location_unused": "locations ANTI JOIN incidents USING (location_id)",
    "location_shared": f"locations SEMI JOIN {_duplicate_keys_sql('location_id', 'incidents')} USING (location_id)",
    "feed_key_null": "feed WHERE incident_key IS NULL",
    "feed_key_repeated": _duplicate_keys_sql("incident_key", "feed"),
    "feed_key_stored": "(SELECT DISTINCT incident_key FROM feed) SEMI JOIN incidents USING (incident_key)",
}

CHECK_TABLE_KEYS = (
    f"WITH feed AS (SELECT incident_key FROM {CLEAN_FEED}) "
    + " UNION ALL ".join(
        f"SELECT '{rule}' AS rule_name, count(*) AS violations FROM {from_clause}"
        for rule, from_clause in _VIOLATIONS.items()
    )
)

AUDIT_LOAD = """
SELECT (SELECT count(*) FROM incidents) AS incident_count, count(*) AS location_count,
       count(DISTINCT boro) AS borough_count, count(DISTINCT precinct) AS precinct_count
FROM locations
"""

_EXPECTED_CALENDAR = {
    "year": "year(occur_date)",
    "month": "month(occur_date)",
    "month_name": "strftime(occur_date, '%b')",
    "day_of_week": "dayname(occur_date)",
    "hour": "TRY_CAST(regexp_extract(occur_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$', 1) AS INTEGER)",
}

AUDIT_CALENDAR_DRIFT = " UNION ALL ".join(f"""
    SELECT incident_key, '{name}' AS column_name, CAST({name} AS VARCHAR) AS stored_value,
           CAST({expected} AS VARCHAR) AS expected_value
    FROM incidents WHERE {name} IS DISTINCT FROM {expected}
    """ for name, expected in _EXPECTED_CALENDAR.items())

AUDIT_SELECTION_LOSSES = """
SELECT year, status, count(*) AS incident_count, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (SELECT CAST(year(occur_date) AS INTEGER) AS year,
             CASE WHEN occur_date IS NULL THEN 'no_date' WHEN locations.location_id IS NULL THEN 'no_location'
                  WHEN boro IS NULL THEN 'no_borough' WHEN loc_of_occur_desc IS NULL THEN 'no_location_type'
                  ELSE 'selected' END AS status
      FROM incidents LEFT JOIN locations ON incidents.location_id = locations.location_id)
GROUP BY year, status
"""

AUDIT_PRECINCT_BOROUGHS = """
WITH usual AS (
    SELECT precinct, boro AS usual_boro, count(*) / sum(count(*)) OVER (PARTITION BY precinct) AS usual_share
    FROM locations WHERE boro IS NOT NULL GROUP BY precinct, boro
    QUALIFY row_number() OVER (PARTITION BY precinct ORDER BY count(*) DESC, boro) = 1
)
SELECT location_id, precinct, boro, usual_boro, usual_share
FROM locations JOIN usual USING (precinct) WHERE boro IS DISTINCT FROM usual_boro
"""
