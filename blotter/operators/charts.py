"""Aggregations for individual charts over any set of incidents.

Rows are counted first, with map-side combining. Ranks and shares then use windows over the counts, which
have one row per bar of the chart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from blotter.functions.columns import complex_literal, create_label_table
from blotter.functions.text import recode, title_case
from blotter.operators.selection import LOCATION_LABELS

TOP_CLASSES = 8
TOP_PRECINCTS = 15


def count_by(incidents: DataFrame, *columns: str) -> DataFrame:
    """Count incidents per observed combination of ``columns``, excluding rows with a null in any of them."""
    for column in columns:
        incidents = incidents.where(col(column).isNotNull())
    return incidents.groupBy(*columns).agg(count("*").alias("incident_count"))


def count_over_labels(
    incidents: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Count incidents per label, with a ``sort_order`` that follows ``labels``.

    ``column`` must contain only values from ``labels``. A label that never occurs has a null count.
    """
    unit_counts = incidents.select(column, lit(1).alias("incident_count"))
    padded = unit_counts.unionByName(
        create_label_table(incidents.sparkSession, column, labels),
        allowMissingColumns=True,
    )
    counts = padded.groupBy(column).agg(F.sum("incident_count").alias("incident_count"))
    sort_order = array_position(
        complex_literal(labels, "array<string>"), col(column)
    ).cast("int")
    return counts.select(column, sort_order.alias("sort_order"), "incident_count")


def with_share(counts: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each row's ``share`` of the total count, overall or within ``partition_cols``."""
    total = F.sum("incident_count").over(Window.partitionBy(*partition_cols))
    return counts.withColumn("share", col("incident_count") / total)


def rank_by_count(incidents: DataFrame, column: str) -> DataFrame:
    """Count incidents per value and assign ``sort_order`` by descending count, then ascending value."""
    sort_order = row_number().over(Window.orderBy(desc("incident_count"), column))
    return count_by(incidents, column).select(
        column, sort_order.alias("sort_order"), "incident_count"
    )


def top_values(incidents: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent values, ranked by ascending count for a horizontal bar chart."""
    top_counts = (
        count_by(incidents, column).orderBy(desc("incident_count"), column).limit(limit)
    )
    sort_order = row_number().over(Window.orderBy("incident_count", column))
    return top_counts.select(column, sort_order.alias("sort_order"), "incident_count")


def location_label(location_type: Column) -> Column:
    """Format a stored location type as a chart label."""
    return recode(title_case(location_type), LOCATION_LABELS)


def precinct_label(precinct: Column) -> Column:
    """Format a precinct number as a chart label."""
    return concat(lit("Precinct "), precinct.cast("string"))


def dataset_summary(view: DataFrame) -> DataFrame:
    """Return one row with the record, borough and precinct counts and the range of years."""
    precinct_stats = view.groupBy("boro", "precinct").agg(
        count("*").alias("records"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return precinct_stats.agg(
        coalesce(F.sum("records"), lit(0)).alias("record_count"),
        count_distinct("boro").alias("borough_count"),
        count_distinct("precinct").alias("precinct_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
