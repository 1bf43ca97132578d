"""Data quality checks on the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import audits
from blotter.operators.keys import count_key_violations
from blotter.sources.tables import read_warehouse_tables, read_table


def check_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key constraint violations in the warehouse tables and conflicts that loading the feed would cause."""
    return count_key_violations(
        read_warehouse_tables(spark, data_dir),
        read_table(spark, data_dir, "incident_feed"),
    )


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for both warehouse tables and distinct counts of boroughs and precincts."""
    return audits.table_totals(read_warehouse_tables(spark, data_dir))


def audit_calendar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored calendar values that no longer match the incident's date and time."""
    return audits.find_calendar_mismatches(read_table(spark, data_dir, "incidents"))


def audit_selection_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year by whether, and why, the dashboard's default selection excludes them."""
    return audits.count_selection_exclusions(read_warehouse_tables(spark, data_dir))


def audit_precinct_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose borough is null or differs from their precinct's most frequent borough."""
    return audits.find_borough_mismatches(read_table(spark, data_dir, "locations"))
