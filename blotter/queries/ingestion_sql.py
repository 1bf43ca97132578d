"""The ingestion queries in DuckDB SQL."""

from __future__ import annotations

from blotter.queries.cleaning_sql import (
    clean_text_sql,
    clean_records_sql,
    deduplicate_sql,
)
from blotter.schema import CALENDAR_FIELDS, SOURCE_FIELDS
from blotter.sources.csv_files import NULL_CELLS

_RESPONSES = """(
    SELECT * EXCLUDE (elements),
           CASE WHEN len(list_filter(elements, lambda item: json_type(item) = 'OBJECT')) = len(elements)
                THEN elements END AS records
    FROM (SELECT * EXCLUDE (body),
                 CASE WHEN http_status = 200 AND json_valid(body) THEN
                      CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
          FROM api_pages))"""

RESPONSE_RECORDS = f"""(
    SELECT response_id, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS record_no, fetch_id, page_no,
           unnest(records) AS record
    FROM {_RESPONSES})"""

_PAGES_READ = f"""(
    SELECT * FROM (
        SELECT response_id, fetch_id, page_no, len(records) AS size, size = 0 OR size < page_limit AS is_short
        FROM {_RESPONSES} WHERE records IS NOT NULL AND page_no >= 0
        QUALIFY response_id = min(response_id) OVER (PARTITION BY fetch_id, page_no))
    WINDOW earlier AS (PARTITION BY fetch_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) FILTER (NOT is_short) OVER earlier = page_no)"""

AUDIT_FETCHES = f"""
WITH progress AS (
    SELECT fetch_id, bool_or(is_short) AS ended, count(*) AS pages, CAST(sum(size) AS BIGINT) AS size
    FROM {_PAGES_READ} GROUP BY fetch_id
), answers AS (
    SELECT fetch_id, count(*) AS response_count, count(*) - count(records) AS bad_responses
    FROM {_RESPONSES} GROUP BY fetch_id
)
SELECT fetch_id, CASE WHEN ended THEN 'complete' ELSE 'failed' END AS outcome,
       coalesce(pages, 0) AS pages_read, coalesce(size, 0) AS records_read,
       CASE WHEN ended IS NOT TRUE THEN CAST(coalesce(pages, 0) AS INTEGER) END AS resume_page_no,
       response_count, bad_responses
FROM answers LEFT JOIN progress USING (fetch_id)
"""

AUDIT_PAGE_EDGES = f"""
WITH keys AS (
    SELECT fetch_id, page_no, {clean_text_sql("raw_key")} AS incident_key,
           response_id IN (SELECT min(response_id) FROM {_RESPONSES} WHERE records IS NOT NULL
                           GROUP BY fetch_id, page_no) AS is_kept
    FROM (SELECT *, record ->> 'incident_key' AS raw_key FROM {RESPONSE_RECORDS})
)
SELECT fetch_id, incident_key,
       CASE WHEN bool_or(is_kept) THEN 'on_several_pages' ELSE 'only_in_a_later_answer' END AS finding,
       min(page_no) AS first_page_no, max(page_no) AS last_page_no
FROM keys WHERE incident_key IS NOT NULL
GROUP BY fetch_id, incident_key HAVING count(DISTINCT page_no) FILTER (is_kept) <> 1
"""

NORMALIZE_HEADERS = f"""
SELECT key AS source_key,
       CASE upper(key) WHEN 'LATITUDE' THEN 'Latitude' WHEN 'LONGITUDE' THEN 'Longitude' ELSE upper(key) END
           AS column_name,
       count(*) AS record_count, count(value) AS filled_count
FROM (SELECT unnest(map_entries(CAST(record AS MAP(VARCHAR, VARCHAR))), recursive := true) FROM {RESPONSE_RECORDS})
GROUP BY key
"""

_SNAPSHOT_FIELDS = ", ".join(
    f"nullif(record ->> '{name}', '') AS {name}" for name in SOURCE_FIELDS
)

EXTRACT_RAW_SNAPSHOT = f"""
SELECT fetch_id, page_no, record_no, {_SNAPSHOT_FIELDS}
FROM {RESPONSE_RECORDS}
WHERE response_id IN (SELECT response_id FROM {_PAGES_READ} QUALIFY bool_or(is_short) OVER (PARTITION BY fetch_id))
"""

_LINES = r"""(
    SELECT file_id, generate_subscripts(lines, 1) - 2 AS record_no, unnest(lines) AS line
    FROM (SELECT file_id,
                 list_filter(regexp_extract_all(content, '("[^"]*"|[^"\r\n])+'), lambda line: trim(line, ' ') <> '')
                     AS lines
          FROM csv_snapshots))"""

_CELLS = f"""(
    SELECT file_id, CAST(record_no AS INTEGER) AS record_no,
           list_transform(regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                          lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)
               AS cells
    FROM {_LINES})"""

_FILE_RECORDS = f"""(
    SELECT file_id, records.record_no, headers.cells AS header,
           list_transform(headers.cells, lambda name: lower(name)) AS names,
           list_transform(records.cells, lambda cell: CASE WHEN cell NOT IN {NULL_CELLS} THEN cell END) AS cells
    FROM {_CELLS} records JOIN {_CELLS} headers USING (file_id)
    WHERE headers.record_no = -1 AND records.record_no >= 0)"""

_PROJECTED_FIELDS = ", ".join(
    f"cells[list_position(names, '{name}')] AS {name}" for name in SOURCE_FIELDS
)

READ_CSV_SNAPSHOTS = (
    f"SELECT file_id, record_no, {_PROJECTED_FIELDS} FROM {_FILE_RECORDS}"
)

INFER_CSV_TYPES = rf"""
SELECT file_id, CAST(place - 1 AS INTEGER) AS column_no, column_name,
       CASE WHEN count(*) FILTER (regexp_full_match(cell, '\s*[+-]?[0-9]{{1,18}}\s*')) = count(*) THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(cell, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))
                 = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS record_count, count(*) - count(cell) AS null_count
FROM (SELECT file_id, generate_subscripts(header, 1) AS place, unnest(header) AS column_name, unnest(cells) AS cell
      FROM {_FILE_RECORDS})
WHERE place IS NOT NULL
GROUP BY file_id, place, column_name
"""

_ACCEPTED_RECORDS = f"({READ_CSV_SNAPSHOTS} WHERE list_has_all(names, ['incident_key', 'occur_date', 'occur_time']))"

TRANSFORM_CSV_SNAPSHOT = f"""
SELECT * FROM {deduplicate_sql(clean_records_sql(_ACCEPTED_RECORDS, "file_id, record_no"), "file_id, record_no")}
"""

TRANSFORM_EXTRA_COLUMNS = f"""
WITH accepted AS MATERIALIZED (
    SELECT file_id, record_no, cells, list_transform(header, lambda name: upper(name)) AS header
    FROM {_FILE_RECORDS} WHERE list_has_all(names, ['incident_key', 'occur_date', 'occur_time'])
), extras AS (
    SELECT DISTINCT column_name FROM (SELECT unnest(header) AS column_name FROM accepted)
    WHERE lower(column_name) NOT IN {("", "file_id", "record_no", *SOURCE_FIELDS, *CALENDAR_FIELDS)}
)
SELECT file_id, record_no, column_name, incident_key, {clean_text_sql("raw_cell")} AS cell_value
FROM (SELECT *, cells[list_position(header, column_name)] AS raw_cell
      FROM ({TRANSFORM_CSV_SNAPSHOT}) JOIN accepted USING (file_id, record_no), extras)
"""

RECEIVED_RECORDS = f"""(
    SELECT response_id, record_no, fetch_id, page_no, {clean_text_sql("raw_key")} AS incident_key,
           CASE WHEN response_id NOT IN (SELECT min(response_id) FROM {_RESPONSES} WHERE records IS NOT NULL
                                         GROUP BY fetch_id, page_no) THEN 'repeated_page'
                WHEN fetch_id NOT IN (SELECT fetch_id FROM {_PAGES_READ} WHERE is_short) THEN 'failed_fetch'
                WHEN response_id NOT IN (SELECT response_id FROM {_PAGES_READ}) THEN 'unread_page' END AS page_fate
    FROM (SELECT *, record ->> 'incident_key' AS raw_key FROM {RESPONSE_RECORDS}))"""

WRITE_CSV_SNAPSHOT = (
    "SELECT seq, nullif(COLUMNS(* EXCLUDE (seq)), '') FROM raw_incidents"
)
