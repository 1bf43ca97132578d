"""Individual cleaning steps, the full cleaning pipeline and data quality reports over ``raw_incidents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.numbers import is_fractional, parse_number
from blotter.operators import audits, cleaning, modeling, quality
from blotter.plans.transform import quarantine_records, write_clean_table
from blotter.runtime import pin, new_scratch_path
from blotter.schema import CALENDAR_FIELDS, COORDINATE_FIELDS, TEXT_FIELDS
from blotter.sources.tables import read_table

_ARRIVAL_COLUMNS = ["seq"]


def _read_raw_incidents(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    records = read_table(spark, data_dir, "raw_incidents")
    return records.select("seq", *fields) if fields else records


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates in ISO or month/day/year format. Unparseable values become null."""
    return cleaning.parse_dates(_read_raw_incidents(spark, data_dir, "occur_date"))


def clean_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid hour:minute:second times to ``HH:MM``. Other values become null."""
    return cleaning.parse_times(_read_raw_incidents(spark, data_dir, "occur_time"))


def clean_title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text fields by trimming whitespace and converting to title case."""
    return cleaning.normalize_text(
        _read_raw_incidents(spark, data_dir, *TEXT_FIELDS), TEXT_FIELDS
    )


def clean_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize text fields and replace placeholders such as ``UNKNOWN`` with null."""
    return cleaning.clean_text(
        _read_raw_incidents(spark, data_dir, *TEXT_FIELDS), TEXT_FIELDS
    )


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four coordinate fields as numbers. Invalid values become null."""
    return cleaning.parse_coordinates(
        _read_raw_incidents(spark, data_dir, *COORDINATE_FIELDS)
    )


def clean_precinct(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse precincts as integers. Fractional values are nulled and flagged, or fail the job if ``strict`` is set."""
    flagged_records = _read_raw_incidents(spark, data_dir, "precinct").withColumn(
        "fractional", is_fractional(parse_number(col("precinct")))
    )
    return cleaning.parse_precinct(flagged_records, strict)


def clean_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize borough names. Unrecognized names pass through."""
    return cleaning.clean_fields(_read_raw_incidents(spark, data_dir, "boro"))


def clean_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, month name, weekday and hour for each record."""
    parsed_records = cleaning.clean_fields(
        _read_raw_incidents(spark, data_dir, "occur_date", "occur_time")
    )
    return cleaning.add_calendar_columns(parsed_records).select("seq", *CALENDAR_FIELDS)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw record for each cleaned key, with the number of records received for that key."""
    return cleaning.deduplicate_by_arrival(
        _read_raw_incidents(spark, data_dir), _ARRIVAL_COLUMNS, copies="copies"
    )


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean table, with one typed row per incident in date order."""
    return write_clean_table(
        _read_raw_incidents(spark, data_dir), new_scratch_path(spark, "clean")
    ).clean


def assign_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic sequential location IDs from 1, ordered by date and then arrival."""
    deduplicated = cleaning.deduplicate_by_arrival(
        _read_raw_incidents(spark, data_dir, "incident_key", "occur_date"),
        _ARRIVAL_COLUMNS,
    )
    sorted_records = cleaning.sort_by_date(
        cleaning.parse_dates(deduplicated), _ARRIVAL_COLUMNS
    )
    return modeling.assign_location_ids(
        pin(sorted_records.select("incident_key", "seq", "occur_date"))
    )


def audit_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the input and output row counts, duplicates removed and date range."""
    records = _read_raw_incidents(spark, data_dir, "incident_key", "occur_date")
    deduplicated = cleaning.parse_dates(
        cleaning.deduplicate_by_arrival(records, _ARRIVAL_COLUMNS, copies="copies")
    )
    return deduplicated.agg(*audits.cleaning_totals("copies"))


def audit_boroughs_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clean table's boroughs in order of first appearance to help detect unexpected values."""
    deduplicated = cleaning.deduplicate_by_arrival(
        _read_raw_incidents(spark, data_dir, "incident_key", "occur_date", "boro"),
        _ARRIVAL_COLUMNS,
    )
    return audits.list_boroughs_by_first_seen(
        cleaning.clean_fields(deduplicated, skip=["incident_key"])
    )


def quarantine_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined records to separate partitions and return each error with its raw value."""
    validation = quarantine_records(
        _read_raw_incidents(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return quality.explode_validation_errors(validation.quarantined)


def profile_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: null, placeholder, unparseable, usable and distinct counts, and maximum length."""
    return quality.profile_fields(_read_raw_incidents(spark, data_dir))


def audit_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the records for each duplicate key match and, if not, which fields conflict."""
    return quality.find_duplicate_conflicts(_read_raw_incidents(spark, data_dir))
