"""Summaries and consistency checks for the cleaned and stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    row_number,
    struct,
    when,
    year,
)

from blotter.functions.columns import weighted_mode
from blotter.functions.dates import calendar_fields
from blotter.operators.charts import with_share
from blotter.operators.joins import left_join_nullable
from blotter.runtime import materialize
from blotter.schema import Tables


def cleaning_totals(count_column: str) -> list[Column]:
    """Return summary aggregates for a cleaning run. ``count_column`` holds each row's count before deduplication."""
    raw_row_count = coalesce(F.sum(count_column), lit(0))
    return [
        raw_row_count.alias("raw_rows"),
        count("*").alias("clean_rows"),
        (raw_row_count - count("*")).alias("duplicates_removed"),
        F.min("occur_date").alias("first_date"),
        F.max("occur_date").alias("last_date"),
    ]


def list_boroughs_by_first_seen(
    clean_df: DataFrame, tiebreak_columns: Sequence[str] = ("seq",)
) -> DataFrame:
    """Rank boroughs by their earliest incident date, with null dates last."""
    sort_key = struct(
        col("occur_date").isNull().alias("undated"), "occur_date", *tiebreak_columns
    )
    first_seen_df = (
        clean_df.where(col("boro").isNotNull())
        .groupBy("boro")
        .agg(F.min(sort_key).alias("first"))
    )
    return first_seen_df.select(
        "boro",
        row_number().over(Window.orderBy("first")).alias("sort_order"),
        col("first.occur_date").alias("first_date"),
    )


def table_totals(tables: Tables) -> DataFrame:
    """Return one row with both tables' row counts and the locations' distinct borough and precinct counts."""
    location_counts = tables.locations.groupBy("boro", "precinct").agg(
        count("*").alias("locations")
    )
    incident_counts = tables.incidents.agg(count("*").alias("incidents"))
    return location_counts.unionByName(incident_counts, allowMissingColumns=True).agg(
        F.sum("incidents").alias("incident_count"),
        coalesce(F.sum("locations"), lit(0)).alias("location_count"),
        count_distinct("boro").alias("borough_count"),
        count_distinct("precinct").alias("precinct_count"),
    )


def find_calendar_mismatches(incidents: DataFrame) -> DataFrame:
    """Return one row per stored calendar value that differs from the one derived from the incident's date and time."""
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("stored_value"),
            expected.cast("string").alias("expected_value"),
        )
        for name, expected in calendar_fields(
            col("occur_date"), col("occur_time")
        ).items()
    ]
    comparison_df = incidents.select("incident_key", inline(array(*comparisons)))
    return comparison_df.where(~col("stored_value").eqNullSafe(col("expected_value")))


def count_selection_exclusions(tables: Tables) -> DataFrame:
    """Count incidents per year by default selection status: ``selected`` or the first exclusion reason."""
    status = (
        when(col("occur_date").isNull(), "no_date")
        .when(col("located").isNull(), "no_location")
        .when(col("boro").isNull(), "no_borough")
        .when(col("loc_of_occur_desc").isNull(), "no_location_type")
        .otherwise("selected")
    )
    joined_df = left_join_nullable(
        tables.incidents,
        tables.locations.withColumn("located", lit(True)),
        "location_id",
    )
    statuses = joined_df.select(
        year("occur_date").alias("year"), status.alias("status")
    )
    return with_share(
        statuses.groupBy("year", "status").agg(count("*").alias("incident_count")),
        "year",
    )


def find_borough_mismatches(locations: DataFrame) -> DataFrame:
    """Return locations whose borough is null or differs from the most frequent borough in their precinct."""
    borough_counts = (
        locations.where("precinct IS NOT NULL AND boro IS NOT NULL")
        .groupBy("precinct", "boro")
        .count()
    )
    modal_boroughs = borough_counts.groupBy("precinct").agg(
        weighted_mode(col("boro"), col("count")).alias("usual_boro"),
        (F.max("count") / F.sum("count")).alias("usual_share"),
    )
    return (
        locations.join(materialize(modal_boroughs), "precinct")
        .where(~col("boro").eqNullSafe(col("usual_boro")))
        .select("location_id", "precinct", "boro", "usual_boro", "usual_share")
    )
