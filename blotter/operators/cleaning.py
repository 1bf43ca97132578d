"""Convert raw text records into typed incidents.

Each step maps a DataFrame to a DataFrame and skips missing columns. When chained, the field transformations
run in a single whole-stage codegen stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from blotter.functions import dates, numbers, text
from blotter.functions.columns import named
from blotter.operators.dedup import keep_first
from blotter.runtime import MaterializationScope
from blotter.schema import (
    COORDINATE_FIELDS,
    PARSED_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
)

# Canonical names for boroughs that are published with more than one spelling.
BOROUGH_SPELLINGS = {"Bronx": "The Bronx"}


def _convert_columns(
    records: DataFrame, columns: Iterable[str], convert: Callable[[Column], Column]
) -> DataFrame:
    existing_cols = set(records.columns)
    converted_cols = {
        name: convert(named(name)) for name in columns if name in existing_cols
    }
    return records.withColumns(converted_cols) if converted_cols else records


def _parse_numbers(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to finite doubles or null, avoiding a string round trip for existing doubles."""
    double_cols = [
        name for name, dtype in records.dtypes if name in columns and dtype == "double"
    ]
    parsed = _convert_columns(
        records,
        [name for name in columns if name not in double_cols],
        numbers.parse_number,
    )
    return _convert_columns(parsed, double_cols, numbers.finite)


def require_fields(records: DataFrame) -> DataFrame:
    """Require the key, date and time columns, then lowercase source column names and cast their values to string."""
    columns = [
        name.lower() if name.lower() in SOURCE_FIELDS else name
        for name in records.columns
    ]
    missing = [name for name in REQUIRED_FIELDS if name not in columns]
    if missing:
        raise ValueError(f"records lack required columns: {', '.join(missing)}")
    return _convert_columns(
        records.toDF(*columns), SOURCE_FIELDS, lambda value: value.cast("string")
    )


def parse_dates(records: DataFrame) -> DataFrame:
    """Parse ``occur_date`` as a date, or null if invalid. A column that is already a date is left unchanged."""
    if ("occur_date", "date") in records.dtypes:
        return records
    return _convert_columns(records, ["occur_date"], dates.parse_date)


def parse_times(records: DataFrame) -> DataFrame:
    """Convert ``occur_time`` to an ``HH:MM`` string. Not idempotent, because the input must include seconds."""
    return _convert_columns(records, ["occur_time"], dates.parse_time)


def normalize_text(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and title-case ``columns`` so that variants of the same value match."""
    return _convert_columns(records, columns, text.tidy)


def clean_text(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize ``columns``, then replace placeholders such as ``UNKNOWN`` with null."""
    return _convert_columns(records, columns, text.tidy_or_null)


def clean_key(records: DataFrame) -> DataFrame:
    """Clean only ``incident_key``, which is all that deduplication needs."""
    return clean_text(records, ["incident_key"])


def split_by_key(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keyed records with their keys cleaned, and the keyless records unchanged."""
    is_keyless = coalesce(text.is_placeholder(col("incident_key")), lit(True))
    return normalize_text(records.where(~is_keyless), ["incident_key"]), records.where(
        is_keyless
    )


def parse_coordinates(records: DataFrame) -> DataFrame:
    """Parse the four coordinate fields as doubles, or null if invalid. Ranges are not checked."""
    return _parse_numbers(records, COORDINATE_FIELDS)


def parse_precinct(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``precinct`` as a bigint. A fractional value becomes null, or fails the job when ``strict``."""

    def to_bigint(number: Column) -> Column:
        if not strict:
            return numbers.whole_number(number)
        error = raise_error(concat(lit("fractional precinct: "), number.cast("string")))
        return when(numbers.is_fractional(number), error).otherwise(
            numbers.whole_number(number)
        )

    return _convert_columns(
        _parse_numbers(records, ["precinct"]), ["precinct"], to_bigint
    )


def parse_dates_and_numbers(records: DataFrame) -> DataFrame:
    """Parse the date and numeric fields, which are smaller to shuffle as typed values than as strings.

    ``precinct`` keeps any fractional part so that ``parse_precinct`` can still reject it after deduplication.
    """
    return _parse_numbers(parse_coordinates(parse_dates(records)), ["precinct"])


def recode_borough(records: DataFrame) -> DataFrame:
    """Map borough names to their canonical spelling. Expects cleaned text; unknown names pass through."""
    return _convert_columns(
        records, ["boro"], lambda name: text.recode(name, BOROUGH_SPELLINGS)
    )


def add_calendar_columns(records: DataFrame) -> DataFrame:
    """Add year, month, month name, weekday and hour columns. Expects parsed dates and times."""
    return records.withColumns(
        dates.calendar_fields(col("occur_date"), col("occur_time"))
    )


def clean_fields(
    records: DataFrame, skip: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Apply all field transformations without adding or removing rows or columns.

    String columns other than the source fields are cleaned as free text. Free-text columns listed in ``skip``
    and dates that are already parsed are left unchanged.
    """
    string_cols = [
        name for name, dtype in records.dtypes if dtype == "string" and name not in skip
    ]
    if "occur_date" in string_cols:
        records = parse_dates(records)
    records = clean_text(
        parse_times(records),
        [name for name in string_cols if name not in PARSED_FIELDS],
    )
    return recode_borough(parse_precinct(parse_coordinates(records), strict))


def clean_keyed_records(records: DataFrame) -> DataFrame:
    """Clean and return all records that have a key, without deduplicating."""
    return clean_fields(split_by_key(records)[0], skip=["incident_key"])


def deduplicate_by_arrival(
    records: DataFrame, arrival: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Keep the first record to arrive for each cleaned key, leaving its other fields unchanged."""
    return keep_first(clean_key(records), ["incident_key"], arrival, copies)


def sort_by_date(incidents: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Sort by date with nulls last. Arrival order breaks ties and lets a skewed date span multiple partitions."""
    return incidents.orderBy(col("occur_date").asc_nulls_last(), *arrival)


def finish_cleaning(
    deduplicated: DataFrame, arrival: Sequence[str], strict: bool = False
) -> DataFrame:
    """Sort by date, clean the non-key fields and add calendar columns. Expects cleaned keys.

    The expensive text cleaning runs after the sort so that the sort's sampling pass does not repeat it.
    """
    ordered = sort_by_date(parse_dates(deduplicated), arrival)
    return add_calendar_columns(
        clean_fields(ordered, skip=["incident_key", *arrival], strict=strict)
    )


def clean_incidents(
    records: DataFrame,
    arrival: Sequence[str] = ("seq",),
    strict: bool = False,
    copies: str | None = None,
    steps: MaterializationScope | None = None,
) -> DataFrame:
    """Return one typed row per incident key, sorted by date, with all fields from the first record to arrive.

    ``arrival`` lists the columns that define a unique arrival order. Records without a key are treated
    as one incident. Missing optional fields are not added, and extra columns are retained.

    The sort reads its input twice, first to sample it. Passing ``steps`` materializes the deduplicated
    records so that their shuffle output is fetched and aggregated only once.
    """
    deduplicated = deduplicate_by_arrival(
        parse_dates_and_numbers(require_fields(records)), arrival, copies
    )
    return finish_cleaning(
        steps.store(deduplicated) if steps else deduplicated, arrival, strict
    )
