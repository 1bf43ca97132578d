"""Time series aggregations of incident counts.

Every window runs over pre-aggregated daily or yearly counts, so its size depends on the date range rather than
the number of incidents, even for a heavily skewed precinct or borough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from blotter.functions.columns import weighted_mode, complex_literal
from blotter.functions.dates import WEEKDAY_NAMES
from blotter.operators.charts import TOP_PRECINCTS, count_by

HOURS_PER_WEEK = 7 * 24


def weekday_hour_grid(view: DataFrame) -> DataFrame:
    """Compute each borough's incident count and share for all 168 hours of the week."""
    valid_hours_df = view.where(col("hour").between(0, 23)).withColumn(
        "slot", weekday("occur_date") * 24 + col("hour")
    )
    borough_counts = (
        count_by(valid_hours_df, "boro", "slot")
        .groupBy("boro")
        .agg(
            map_from_entries(collect_list(struct("slot", "incident_count"))).alias(
                "counts"
            ),
            F.sum("incident_count").alias("total"),
        )
    )
    hour_of_week = col("slot")
    count = coalesce(try_element_at("counts", hour_of_week), lit(0))
    return borough_counts.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "boro",
        get(
            complex_literal(WEEKDAY_NAMES, "array<string>"),
            (hour_of_week / 24).cast("int"),
        ).alias("day_of_week"),
        (hour_of_week % 24).alias("hour"),
        count.alias("incident_count"),
        (count / col("total")).alias("share"),
    )


def borough_year_trend(view: DataFrame) -> DataFrame:
    """Compute each borough's count, share, year-over-year change and running total for every year in the data's range."""
    year = col("year")
    count = col("incident_count")
    previous_count = col("previous_count")
    global_window = Window.partitionBy()
    borough_window = Window.partitionBy("boro").orderBy("year")
    # Fill gaps: each observed year generates the missing years after it, and the first also those before it.
    year_range = sequence(
        when(lag(year).over(borough_window).isNull(), col("first_year")).otherwise(
            year
        ),
        coalesce(lead(year).over(borough_window) - 1, col("last_year")),
    )
    gap_filled_counts = (
        count_by(view, "boro", "year")
        .withColumns(
            {
                "first_year": F.min(year).over(global_window),
                "last_year": F.max(year).over(global_window),
            }
        )
        .withColumn("covered", year_range)
        .withColumn("each", explode("covered"))
        .select("boro", "each", when(col("each") == year, count).otherwise(0))
        .toDF("boro", "year", "incident_count")
    )
    return (
        gap_filled_counts.withColumn(
            "year_share",
            try_divide(count, F.sum(count).over(Window.partitionBy("year"))),
        )
        .withColumn("previous_count", lag(count).over(borough_window))
        .withColumn(
            "relative_change", try_divide(count - previous_count, previous_count)
        )
        .withColumn("running_count", F.sum(count).over(borough_window))
    )


def precinct_rolling_counts(view: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day, rolling 28-day and prior 28-day counts per precinct and day with incidents."""
    precinct_window = Window.partitionBy("precinct").orderBy("day")

    def sum_over_lookback(start_days_ago: int, end_days_ago: int) -> Column:
        return coalesce(
            F.sum("incident_count").over(
                precinct_window.rangeBetween(-start_days_ago, -end_days_ago)
            ),
            lit(0),
        )

    daily_counts = count_by(view, "precinct", "occur_date").withColumn(
        "day", unix_date("occur_date")
    )
    return daily_counts.select(
        "precinct",
        "occur_date",
        col("incident_count").alias("day_count"),
        sum_over_lookback(6, 0).alias("last_7_days"),
        sum_over_lookback(27, 0).alias("last_28_days"),
        sum_over_lookback(55, 28).alias("prior_28_days"),
    )


def precinct_year_ranks(view: DataFrame, top_n: int = TOP_PRECINCTS) -> DataFrame:
    """Return each year's ``top_n`` precincts by count, with their prior-year rank and most frequent location class."""
    class_counts = (
        view.where(col("precinct").isNotNull())
        .groupBy("year", "precinct", "loc_classfctn_desc")
        .count()
    )
    yearly_counts = class_counts.groupBy("year", "precinct").agg(
        F.sum("count").alias("incident_count"),
        weighted_mode(col("loc_classfctn_desc"), col("count")).alias("top_class"),
    )
    rank_window = Window.partitionBy("year").orderBy(desc("incident_count"), "precinct")
    previous_year_window = (
        Window.partitionBy("precinct").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_counts.withColumn("year_rank", row_number().over(rank_window))
        .withColumn("previous_rank", F.max("year_rank").over(previous_year_window))
        .where(col("year_rank") <= top_n)
        .select(
            "year",
            "precinct",
            "incident_count",
            "year_rank",
            "previous_rank",
            "top_class",
        )
    )
