"""Ingestion queries over recorded JSON responses, CSV files and the snapshots built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from blotter.functions.columns import named
from blotter.plans.extract import ARRIVAL_COLUMNS, extract_snapshot
from blotter.plans.transform import (
    FILE_ARRIVAL_COLUMNS,
    KNOWN_FILE_COLUMNS,
    transform_files,
)
from blotter.runtime import new_scratch_path
from blotter.schema import SOURCE_FIELDS
from blotter.sources import csv_files, fetches, json_pages
from blotter.sources.snapshots import write_snapshot
from blotter.sources.tables import read_table


def audit_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each paginated fetch: its outcome, pages and records read, and the resume page if it failed."""
    return fetches.summarize_fetches(
        fetches.trace_pages(read_table(spark, data_dir, "api_pages"))
    )


def audit_page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that a fetch missed or saw on multiple pages, which indicates a non-unique source sort key."""
    return fetches.find_shifted_keys(read_table(spark, data_dir, "api_pages"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source JSON key with its snapshot column name, occurrence count and non-null count."""
    return json_pages.profile_json_keys(read_table(spark, data_dir, "api_pages"))


def extract_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records from all completed fetches to a raw CSV snapshot and return its source fields."""
    extraction = extract_snapshot(
        read_table(spark, data_dir, "api_pages"), new_scratch_path(spark, "raw")
    )
    return extraction.snapshot.select(*ARRIVAL_COLUMNS, *SOURCE_FIELDS)


def read_csv_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with different schemas into one DataFrame of strings, aligning columns by header name."""
    return csv_files.file_records(read_table(spark, data_dir, "csv_snapshots"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and null count of each column in each CSV file to detect schema drift."""
    return csv_files.infer_column_types(read_table(spark, data_dir, "csv_snapshots"))


def write_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as a CSV snapshot, overwrite it in place and return the resulting contents."""
    raw_df = read_table(spark, data_dir, "raw_incidents")
    path = new_scratch_path(spark, "raw")
    write_snapshot(raw_df, path)
    return write_snapshot(raw_df, path)


def transform_csv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw CSV files into one CSV snapshot and return its known columns."""
    result = transform_files(
        read_table(spark, data_dir, "csv_snapshots"), new_scratch_path(spark, "clean")
    )
    return result.cleaning.clean.select(*KNOWN_FILE_COLUMNS)


def transform_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned CSV snapshot and unpivot columns outside the known schema to one row per incident and column."""
    result = transform_files(
        read_table(spark, data_dir, "csv_snapshots"), new_scratch_path(spark, "clean")
    )
    extra_columns_map = create_map(
        *[expr for name in result.extra_columns for expr in (lit(name), named(name))]
    )
    unpivoted_df = result.cleaning.clean.select(
        *FILE_ARRIVAL_COLUMNS,
        "incident_key",
        explode(extra_columns_map.cast("map<string,string>")),
    )
    return unpivoted_df.selectExpr(
        *FILE_ARRIVAL_COLUMNS,
        "key AS column_name",
        "incident_key",
        "value AS cell_value",
    )
