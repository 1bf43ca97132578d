"""Queries for temporal patterns and trends in incident counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import trends
from blotter.operators.selection import analysis_view, select_incidents
from blotter.sources.tables import read_warehouse_tables


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each borough's selected incidents by weekday and hour."""
    return trends.weekday_hour_grid(
        select_incidents(read_warehouse_tables(spark, data_dir))
    )


def borough_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return selected incident counts by borough and year, with share of the annual total and year-over-year change."""
    return trends.borough_year_trend(
        select_incidents(read_warehouse_tables(spark, data_dir))
    )


def precinct_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 7-day and 28-day counts per precinct, with the count for the prior 28 days."""
    return trends.precinct_rolling_counts(
        analysis_view(read_warehouse_tables(spark, data_dir))
    )


def precinct_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 15 precincts by incident count, with their prior-year rank."""
    return trends.precinct_year_ranks(
        select_incidents(read_warehouse_tables(spark, data_dir))
    )
