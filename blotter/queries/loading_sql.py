"""The loading queries in DuckDB SQL."""

from __future__ import annotations

from blotter.operators.changes import TRACKED_FIELDS
from blotter.operators.drift import MONITORED_FIELDS
from blotter.queries.cleaning_sql import (
    DEDUPLICATED_INCIDENTS,
    clean_records_sql,
    number,
    deduplicate_sql,
)
from blotter.queries.dashboard_sql import JOINED_TABLES, report_sql
from blotter.queries.ingestion_sql import EXTRACT_RAW_SNAPSHOT, RECEIVED_RECORDS
from blotter.schema import PLACE_COLUMNS

CLEAN_FEED = clean_records_sql(
    "(SELECT DISTINCT * FROM incident_feed)", "feed_seq, published_at"
)
KEYED_FEED = f"(SELECT * FROM {CLEAN_FEED} WHERE incident_key IS NOT NULL)"

_TRACKED_COLUMNS = ", ".join(TRACKED_FIELDS)
_PAGE_ORDER = "fetch_id, page_no, record_no"


def _stored_rows_sql(
    clean_relation: str, arrival_order: str, id_offset: str = "0", carry: str = ""
) -> str:
    def round_to_int_sql(expr: str) -> str:
        return f"TRY_CAST(round({expr}) AS INTEGER)"

    return f"""(
        SELECT {carry} incident_key, occur_date, occur_time,
               {id_offset} + row_number() OVER (ORDER BY occur_date NULLS LAST, {arrival_order}) AS location_id,
               year, month, month_name, day_of_week, hour, boro, {round_to_int_sql("precinct")} AS precinct,
               {round_to_int_sql(number("jurisdiction_code"))} AS jurisdiction_code,
               loc_of_occur_desc, loc_classfctn_desc, location_desc,
               {round_to_int_sql("x_coord_cd")} AS x_coord, {round_to_int_sql("y_coord_cd")} AS y_coord, latitude, longitude
        FROM {clean_relation} WHERE incident_key IS NOT NULL)"""


_LOADED = _stored_rows_sql(DEDUPLICATED_INCIDENTS, "seq")

LOAD_REPLACE_TABLES = f"SELECT * FROM {_LOADED}"

_EXTRACTED = deduplicate_sql(
    clean_records_sql(f"({EXTRACT_RAW_SNAPSHOT})", _PAGE_ORDER), _PAGE_ORDER
)

ETL_FULL_LOAD = f"SELECT * FROM {_stored_rows_sql(_EXTRACTED, _PAGE_ORDER)}"

RECONCILE_RECEIVED_RECORDS = f"""
WITH received AS MATERIALIZED {RECEIVED_RECORDS},
     kept AS {deduplicate_sql("(SELECT * FROM received WHERE page_fate IS NULL)", _PAGE_ORDER)}
SELECT own.response_id, own.record_no, own.fetch_id, own.incident_key,
       CASE WHEN own.page_fate IS NOT NULL THEN own.page_fate WHEN own.incident_key IS NULL THEN 'keyless'
            WHEN own.response_id = kept.response_id AND own.record_no = kept.record_no THEN 'loaded'
            ELSE 'duplicate' END AS fate,
       kept.response_id AS kept_response_id, kept.record_no AS kept_record_no
FROM received own LEFT JOIN kept ON own.incident_key = kept.incident_key
"""

ETL_RESTART_AFTER_STOP = f"""
SELECT incident_key, occur_date, occur_time, location_id, boro, precinct, x_coord, y_coord,
       count(*) OVER () AS location_rows
FROM {_LOADED}
"""

ETL_SKIP_WHEN_LOADED = f"""
WITH loaded AS (SELECT count(*) AS incident_count, count(DISTINCT boro) AS borough_count FROM {_LOADED}),
     stored AS (SELECT (SELECT count(*) FROM incidents) AS held, count(DISTINCT boro) FROM locations)
SELECT 'first' AS run_name, 'loaded' AS outcome, * FROM loaded
UNION ALL SELECT 'second', CASE WHEN incident_count > 100 THEN 'skipped' ELSE 'loaded' END, * FROM loaded
UNION ALL SELECT 'existing', 'skipped', * FROM stored WHERE held > 100
UNION ALL SELECT 'existing', 'loaded', * FROM loaded WHERE (SELECT held FROM stored) <= 100
"""

RAW_TO_DASHBOARD = report_sql(_LOADED)

_MAX_LOCATION_ID = """(SELECT coalesce(max(location_id), 0)
                  FROM (SELECT location_id FROM incidents UNION ALL SELECT location_id FROM locations))"""
_NEW_INCIDENTS = f"(SELECT * FROM {deduplicate_sql(KEYED_FEED, 'feed_seq')} ANTI JOIN incidents USING (incident_key))"

APPEND_NEW_INCIDENTS = (
    f"SELECT * FROM {_stored_rows_sql(_NEW_INCIDENTS, 'feed_seq', _MAX_LOCATION_ID)}"
)

# Exclude location IDs because they depend on the feed's batch boundaries.
UPSERTED_VALUES = f"""
WITH winners AS MATERIALIZED {_stored_rows_sql(deduplicate_sql(KEYED_FEED, "feed_seq DESC"), "feed_seq")}
SELECT * EXCLUDE (location_id) FROM winners
UNION ALL BY NAME SELECT * EXCLUDE (location_id) FROM {JOINED_TABLES} ANTI JOIN winners USING (incident_key)
"""


def _report_as_of_sql(as_of: str) -> str:
    published_sql = f"(SELECT * FROM {KEYED_FEED} WHERE published_at <= {as_of})"
    merged_sql = f"""(
        WITH winners AS MATERIALIZED {_stored_rows_sql(deduplicate_sql(published_sql, "feed_seq DESC"), "feed_seq")}
        SELECT * FROM winners UNION ALL BY NAME SELECT * FROM {JOINED_TABLES} ANTI JOIN winners USING (incident_key))"""
    return f"SELECT {as_of} AS as_of, * FROM ({report_sql(merged_sql)})"


DASHBOARD_AS_OF = " UNION ALL ".join(
    _report_as_of_sql(f"TIMESTAMP '{year}-01-01 06:00:00'")
    for year in (2024, 2025, 2026)
)

_LATEST_PER_QUARTER = f"""(
    SELECT *, CAST(date_trunc('quarter', published_at) AS DATE) AS quarter_start
    FROM {KEYED_FEED} QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY incident_key, quarter_start))"""
_WATCHED_VALUES = f"""unnest({list(MONITORED_FIELDS)}) AS field_name,
    unnest([{", ".join(f"CAST({name} AS VARCHAR)" for name in MONITORED_FIELDS)}]) AS value"""

AUDIT_RELEASE_DRIFT = f"""
WITH released AS MATERIALIZED (
    SELECT quarter_start, {_WATCHED_VALUES} FROM {_stored_rows_sql(_LATEST_PER_QUARTER, "feed_seq", carry="quarter_start,")}
), baseline AS (
    SELECT {_WATCHED_VALUES} FROM (SELECT * REPLACE (dayname(occur_date) AS day_of_week) FROM {JOINED_TABLES})
), counted AS (
    SELECT quarter_start, field_name, value, sum(side) AS now, sum(1 - side) AS was
    FROM (SELECT *, 1 AS side FROM released
          UNION ALL SELECT *, 0 FROM (SELECT DISTINCT quarter_start FROM released), baseline)
    GROUP BY ALL
), sized AS (
    SELECT *, sum(now) OVER field AS all_now, nullif(sum(was) OVER field, 0) AS all_was
    FROM counted WINDOW field AS (PARTITION BY quarter_start, field_name)
)
SELECT quarter_start, field_name, CAST(all_now AS BIGINT) AS record_count,
       coalesce(sum(now) FILTER (value IS NULL), 0) / all_now AS null_share,
       coalesce(sum(was) FILTER (value IS NULL), 0) / all_was AS baseline_null_share,
       count(value) FILTER (was = 0) AS unseen_values,
       sum(abs(now * all_was - was * all_now)) / (2 * all_now * all_was) AS distance
FROM sized GROUP BY quarter_start, field_name, all_now, all_was
"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN earlier > 0 AND {name} IS DISTINCT FROM lag({name}) OVER by_release THEN '{name}' END"
    for name in TRACKED_FIELDS
)

_RELEASES = f"""
    SELECT CAST(date_trunc('quarter', published_at) AS DATE) AS quarter_start, incident_key, feed_seq, {_TRACKED_COLUMNS}
    FROM {KEYED_FEED} QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY incident_key, quarter_start)
    UNION ALL SELECT NULL, incident_key, NULL, {_TRACKED_COLUMNS} FROM {JOINED_TABLES}
"""

QUARTERLY_CHANGES = f"""
WITH releases AS ({_RELEASES}), compared AS (
    SELECT *, row_number() OVER by_release - 1 AS earlier, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
    FROM releases WINDOW by_release AS (PARTITION BY incident_key ORDER BY quarter_start NULLS FIRST)
)
SELECT quarter_start, incident_key, feed_seq,
       CASE WHEN earlier = 0 THEN 'new' WHEN changed_fields = '' THEN 'unchanged' ELSE 'changed' END AS change_kind,
       changed_fields
FROM compared WHERE quarter_start IS NOT NULL
"""

RESTATED_YEAR_COUNTS = f"""
WITH releases AS ({_RELEASES}), counted AS (
    SELECT incident_key, quarter_start,
           CASE WHEN boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL THEN year(occur_date) END AS now,
           lag(now) OVER (PARTITION BY incident_key ORDER BY quarter_start NULLS FIRST) AS was,
           lead(quarter_start) OVER (PARTITION BY incident_key ORDER BY quarter_start NULLS FIRST) AS replaced_at
    FROM releases
), moves AS (
    SELECT CAST(year AS INTEGER) AS year, quarter_start, count(*) FILTER (year = now) AS added,
           count(*) FILTER (year = was) AS removed, coalesce(quarter_start, DATE '-infinity') AS as_of
    FROM (SELECT *, unnest([now, was]) AS year FROM counted WHERE now IS DISTINCT FROM was)
    WHERE year IS NOT NULL GROUP BY year, quarter_start
)
SELECT * EXCLUDE (as_of),
       (SELECT count(*) FROM counted
        WHERE now = year AND (counted.quarter_start > as_of OR replaced_at <= as_of) IS NOT TRUE) AS incident_count
FROM moves
"""

INCIDENT_HISTORY = f"""
WITH records AS (
    SELECT incident_key, feed_seq, published_at, {_TRACKED_COLUMNS} FROM {KEYED_FEED}
    UNION ALL SELECT incident_key, NULL, NULL, {_TRACKED_COLUMNS} FROM {JOINED_TABLES}
), starts AS (
    SELECT * FROM records WINDOW in_order AS (PARTITION BY incident_key ORDER BY feed_seq NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
         OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER in_order" for name in TRACKED_FIELDS)}
)
SELECT incident_key, CAST(row_number() OVER in_order AS INTEGER) AS version_no, published_at AS valid_from,
       lead(published_at) OVER in_order AS valid_to, {_TRACKED_COLUMNS}
FROM starts WINDOW in_order AS (PARTITION BY incident_key ORDER BY feed_seq NULLS FIRST)
"""

NORMALIZE_LOCATIONS = f"""
SELECT min(location_id) AS place_id, {", ".join(PLACE_COLUMNS)},
       count(DISTINCT location_id) AS location_count, count(incident_key) AS incident_count
FROM locations LEFT JOIN incidents USING (location_id) GROUP BY ALL
"""

DATABASE_APPEND_TABLES = """
SELECT * REPLACE (CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
                  CASE WHEN isfinite(longitude) THEN longitude END AS longitude)
FROM (SELECT * FROM incidents WHERE location_id IS NULL OR location_id IN (SELECT location_id FROM locations))
FULL JOIN locations USING (location_id)
"""
