"""Jobs that clean raw records or CSV files and write the result as a table or snapshot."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, explode, size, upper, when

from blotter.operators.audits import cleaning_totals
from blotter.operators.cleaning import clean_incidents
from blotter.operators.quality import validate_records
from blotter.runtime import MaterializationScope, materialize
from blotter.schema import CALENDAR_FIELDS, SOURCE_FIELDS
from blotter.sources.csv_files import (
    file_records,
    read_folder_headers,
    folder_records,
    with_header,
)
from blotter.sources.snapshots import select_most_frequent_names, write_snapshot
from blotter.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Columns that define arrival order for file records, and the columns present in every cleaned file snapshot.
FILE_ARRIVAL_COLUMNS = ("file_id", "record_no")
KNOWN_FILE_COLUMNS = (*FILE_ARRIVAL_COLUMNS, *SOURCE_FIELDS, *CALENDAR_FIELDS)


@dataclass(frozen=True)
class CleaningResult:
    """The persisted clean rows and their cleaning metrics."""

    clean: DataFrame
    raw_rows: int
    clean_rows: int
    duplicates_removed: int
    first_date: datetime.date | None
    last_date: datetime.date | None


def clean_and_store(
    records: DataFrame,
    order_by: Sequence[str],
    writer: Callable[[DataFrame], DataFrame],
    strict: bool = False,
) -> CleaningResult:
    """Clean raw records and pass them in date order to ``writer``, which persists them and returns the stored copy.

    Metrics are collected by an ``Observation`` during the write, avoiding an extra pass over the data.
    """
    observation = Observation()
    with MaterializationScope(records.sparkSession) as scope:
        cleaned_records = clean_incidents(
            records, order_by, strict, copies="_raw_rows", steps=scope
        )
        stored_records = writer(
            cleaned_records.observe(observation, *cleaning_totals("_raw_rows")).drop(
                "_raw_rows"
            )
        )
    log.info("cleaned: %s", observation.get)
    return CleaningResult(stored_records, **observation.get)


def write_clean_table(
    records: DataFrame,
    path: str,
    order_by: Sequence[str] = ("seq",),
    strict: bool = False,
) -> CleaningResult:
    """Clean raw records and overwrite the Parquet table at ``path``."""
    return clean_and_store(
        records, order_by, lambda df: overwrite_table(df, path), strict
    )


def write_clean_snapshot(
    records: DataFrame, path: str, order_by: Sequence[str], strict: bool = False
) -> CleaningResult:
    """Clean raw records and overwrite the CSV snapshot at ``path``."""
    return clean_and_store(
        records, order_by, lambda df: write_snapshot(df, path), strict
    )


class FileCleaningResult(NamedTuple):
    """The CSV cleaning result, the rejected files with their missing fields, and the extra columns retained."""

    cleaning: CleaningResult
    rejected_files: DataFrame
    rejected_count: int
    extra_columns: list[str]


def transform_files(
    files: DataFrame, path: str, strict: bool = False
) -> FileCleaningResult:
    """Clean a table of raw CSV files with varying schemas into one snapshot.

    Files without a key, date or time column are rejected. Extra columns are cleaned as text and retained with
    uppercase names. If there are more than ``MOST_EXTRA_COLUMNS``, the least frequent share one column.
    """
    files_with_headers = with_header(files)
    valid_files = files_with_headers.where(size("missing_fields") == 0)
    return _transform(
        materialize(files_with_headers.drop("content")),
        partial(file_records, valid_files),
        path,
        strict,
    )


def transform_folder(
    spark: SparkSession, input_dir: str, path: str, strict: bool = False
) -> FileCleaningResult:
    """Clean the files under ``input_dir`` as in ``transform_files``. Each is either read or reported as rejected."""
    headers = materialize(read_folder_headers(spark, input_dir))
    with MaterializationScope(spark) as scope:
        return _transform(
            headers, partial(folder_records, input_dir, headers, scope), path, strict
        )


def _transform(
    headers: DataFrame,
    read_records: Callable[[Sequence[str], bool], DataFrame],
    path: str,
    strict: bool,
) -> FileCleaningResult:
    has_required_fields = size("missing_fields") == 0
    column_names = headers.where(has_required_fields & col("has_records")).select(
        explode("header").alias("name")
    )
    is_known = col("name").isin("", *map(str.upper, KNOWN_FILE_COLUMNS))
    extra_columns, has_other_fields = select_most_frequent_names(
        column_names.withColumn("name", upper("name")).where(~is_known)
    )
    cleaning = write_clean_snapshot(
        read_records(extra_columns, has_other_fields),
        path,
        FILE_ARRIVAL_COLUMNS,
        strict,
    )
    rejected_files = headers.where(~has_required_fields).select(
        "file_id", "file_name", "missing_fields"
    )
    rejected_count = rejected_files.count()
    log.info(
        "kept the extra columns %s; rejected %d files that lack required columns",
        extra_columns,
        rejected_count,
    )
    return FileCleaningResult(cleaning, rejected_files, rejected_count, extra_columns)


class ValidationResult(NamedTuple):
    """Unmodified raw records split by validation result. Quarantined records include their failure ``reasons``."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_records(records: DataFrame, path: str) -> ValidationResult:
    """Validate raw records and write each to the ``verdict=accepted`` or ``verdict=quarantined`` partition of ``path``."""
    validation_status = when(size("reasons") == 0, "accepted").otherwise("quarantined")
    validated_records = overwrite_table(
        validate_records(records).withColumn("verdict", validation_status),
        path,
        partition_by="verdict",
    )
    return ValidationResult(
        validated_records.where(col("verdict") == "accepted").select(*records.columns),
        validated_records.where(col("verdict") == "quarantined").drop("verdict"),
    )
