"""DuckDB reference SQL for the cleaning queries, plus cleaning expressions reused by other queries."""

from __future__ import annotations

from blotter.schema import (
    CALENDAR_FIELDS,
    COORDINATE_FIELDS,
    PARSED_FIELDS,
    SOURCE_FIELDS,
    TEXT_FIELDS,
)

_WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
_NULL_PLACEHOLDERS = "('', '(Null)', 'Unknown', 'U', 'None', 'Na', 'N/A')"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def title_case_sql(expr: str) -> str:
    """Build SQL that capitalizes each sequence of cased letters in ``expr``."""
    tokens = f"regexp_extract_all({expr}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    capitalized_tokens = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} = '' THEN '' ELSE list_aggregate({capitalized_tokens}, 'string_agg', '') END"


def clean_text_sql(expr: str) -> str:
    """Build SQL that trims and title-cases ``expr``, replacing placeholders with null."""
    return f"list_filter([{title_case_sql(strip_sql(expr))}], lambda tidy: tidy NOT IN {_NULL_PLACEHOLDERS})[1]"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({strip_sql(expr)} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({strip_sql(expr)}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def date(expr: str) -> str:
    """Build SQL that parses ``expr`` as a date, or null if invalid."""
    iso_pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([Tt]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3})?"
    mdy_pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    return f"""CASE
        WHEN regexp_full_match({expr}, '{iso_pattern}') AND {expr} NOT LIKE '0000%' THEN TRY_CAST({expr}[1:10] AS DATE)
        WHEN regexp_full_match({expr}, '{mdy_pattern}') AND {expr} NOT LIKE '%0000'
        THEN CAST(try_strptime({expr}, '%m/%d/%Y') AS DATE) END"""


def parse_time_sql(expr: str) -> str:
    """Build SQL that normalizes ``expr`` to ``HH:MM``, or null if invalid."""
    hour, minute, second = (
        f"TRY_CAST(split_part({expr}, ':', {index}) AS INTEGER)" for index in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?')
        AND {hour} < 24 AND {minute} < 60 AND {second} < 60 THEN printf('%02d:%02d', {hour}, {minute}) END"""


def clean_field_sql(field: str) -> str:
    """Build the SQL expression that cleans a source field."""
    if field == "occur_date":
        return date(field)
    if field == "occur_time":
        return parse_time_sql(field)
    if field in COORDINATE_FIELDS:
        return number(field)
    if field == "precinct":
        integer_value = f"list_filter([{number(field)}], lambda n: n = floor(n) AND abs(n) < 9007199254740992)[1]"
        return f"CAST({integer_value} AS BIGINT)"
    if field == "boro":
        return f"regexp_replace({clean_text_sql(field)}, '^Bronx$', 'The Bronx')"
    return clean_text_sql(field)


def clean_records_sql(source: str, passthrough_columns: str) -> str:
    """Build a subquery over ``source`` selecting ``passthrough_columns``, cleaned source fields and calendar fields."""
    fields = ", ".join(f"{clean_field_sql(name)} AS {name}" for name in SOURCE_FIELDS)
    return f"""(
        SELECT *, CAST(year(occur_date) AS INTEGER) AS year, CAST(month(occur_date) AS INTEGER) AS month,
               strftime(occur_date, '%b') AS month_name, dayname(occur_date) AS day_of_week,
               CAST(occur_time[1:2] AS INTEGER) AS hour
        FROM (SELECT {passthrough_columns}, {fields} FROM {source}))"""


def deduplicate_sql(source: str, order_by: str) -> str:
    """Build a subquery that deduplicates ``source`` by incident key, keeping the first row by ``order_by``."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY incident_key ORDER BY {order_by}) = 1)"


_CLEANED = clean_records_sql("raw_incidents", "seq")
DEDUPLICATED_INCIDENTS = deduplicate_sql(_CLEANED, "seq")

CLEAN_DATES = f"SELECT seq, occur_date FROM {_CLEANED}"

CLEAN_TIMES = f"SELECT seq, occur_time FROM {_CLEANED}"

CLEAN_TITLE_CASE = f"""
SELECT seq, {", ".join(f"{title_case_sql(strip_sql(name))} AS {name}" for name in TEXT_FIELDS)} FROM raw_incidents
"""

CLEAN_NULL_TOKENS = f"""
SELECT seq, {", ".join(f"{clean_text_sql(name)} AS {name}" for name in TEXT_FIELDS)} FROM raw_incidents
"""

CLEAN_COORDINATES = f"SELECT seq, {', '.join(COORDINATE_FIELDS)} FROM {_CLEANED}"

CLEAN_PRECINCT = f"""
SELECT seq, {clean_field_sql("precinct")} AS precinct, coalesce(value <> floor(value), false) AS fractional
FROM (SELECT *, {number("precinct")} AS value FROM raw_incidents)
"""

CLEAN_BOROUGH = f"SELECT seq, boro FROM {_CLEANED}"

CLEAN_TIME_FEATURES = f"SELECT seq, {', '.join(CALENDAR_FIELDS)} FROM {_CLEANED}"

CLEAN_INCIDENTS = f"SELECT * FROM {DEDUPLICATED_INCIDENTS}"

DEDUP_BY_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY incident_key) AS copies
FROM (SELECT * REPLACE ({clean_text_sql("incident_key")} AS incident_key) FROM raw_incidents)
QUALIFY seq = min(seq) OVER (PARTITION BY incident_key)
"""

ASSIGN_LOCATION_IDS = f"""
SELECT incident_key, seq, occur_date, row_number() OVER (ORDER BY occur_date NULLS LAST, seq) AS location_id
FROM {DEDUPLICATED_INCIDENTS} WHERE incident_key IS NOT NULL
"""

AUDIT_CLEANING = f"""
SELECT (SELECT count(*) FROM raw_incidents) AS raw_rows, count(*) AS clean_rows,
       (SELECT count(*) FROM raw_incidents) - count(*) AS duplicates_removed,
       min(occur_date) AS first_date, max(occur_date) AS last_date
FROM {DEDUPLICATED_INCIDENTS}
"""

AUDIT_BOROUGHS_SEEN = f"""
WITH firsts AS (
    SELECT * FROM {DEDUPLICATED_INCIDENTS} WHERE boro IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY boro ORDER BY occur_date NULLS LAST, seq) = 1
)
SELECT boro, CAST(row_number() OVER (ORDER BY occur_date NULLS LAST, seq) AS INTEGER) AS sort_order,
       occur_date AS first_date
FROM firsts
"""

_VALIDATION_RULES = [
    ("missing_key", "incident_key", "clean_key IS NULL"),
    ("repeated_key", "incident_key", "clean_key IS NOT NULL AND seq > first_seq"),
    ("bad_date", "occur_date", f"{date('occur_date')} IS NULL"),
    ("bad_time", "occur_time", f"{parse_time_sql('occur_time')} IS NULL"),
    *[
        (
            f"bad_{name}",
            name,
            f"{clean_text_sql(name)} IS NOT NULL AND {clean_field_sql(name)} IS NULL",
        )
        for name in ("precinct", *COORDINATE_FIELDS)
    ],
]

QUARANTINE_RAW_RECORDS = f"""
WITH keyed AS (
    SELECT *, min(seq) OVER (PARTITION BY clean_key) AS first_seq
    FROM (SELECT *, {clean_text_sql("incident_key")} AS clean_key FROM raw_incidents)
)
""" + " UNION ALL ".join(
    f"SELECT seq, '{reason}' AS reason, clean_key AS incident_key, keyed.{field} AS raw_value FROM keyed WHERE {condition}"
    for reason, field, condition in _VALIDATION_RULES
)

PROFILE_RAW_FIELDS = " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, count(*) FILTER (raw IS NULL) AS null_count,
           count(raw) FILTER (NOT present) AS placeholder_count,
           count(*) FILTER (present AND NOT parsed) AS unparseable_count,
           count(*) FILTER (present AND parsed) AS usable_count,
           count(DISTINCT raw) AS distinct_count, CAST(max(length(raw)) AS INTEGER) AS max_length
    FROM (SELECT {name} AS raw, {clean_text_sql(name)} IS NOT NULL AS present,
                 {clean_field_sql(name) if name in PARSED_FIELDS else name} IS NOT NULL AS parsed
          FROM raw_incidents)
    """ for name in SOURCE_FIELDS)

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in SOURCE_FIELDS[1:]
)

AUDIT_DUPLICATE_CONFLICTS = f"""
SELECT incident_key, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT ({", ".join(SOURCE_FIELDS[1:])})) AS variant_count,
       concat_ws(',', {_CONFLICTING_FIELDS}) AS conflicting_fields
FROM {_CLEANED} WHERE incident_key IS NOT NULL GROUP BY incident_key HAVING count(*) > 1
"""
