"""Distribution drift between each feed release and the stored incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from blotter.functions.dates import weekday_name
from blotter.operators.cleaning import add_calendar_columns, clean_fields, split_by_key
from blotter.operators.dedup import keep_last
from blotter.operators.modeling import join_tables, build_locations
from blotter.runtime import materialize, run_concurrently
from blotter.schema import Tables

MONITORED_FIELDS = (
    "boro",
    "precinct",
    "jurisdiction_code",
    "loc_of_occur_desc",
    "loc_classfctn_desc",
    "location_desc",
    "hour",
    "day_of_week",
)
_RELEASE_FIELD_KEYS = ["quarter_start", "field_name"]


def compute_release_drift(tables: Tables, feed: DataFrame) -> DataFrame:
    """Compute the null share, unseen value count and ``distance`` per quarterly release and monitored field.

    A release contains each incident's latest record of the quarter. ``distance`` is the total variation distance
    between the field's distributions in the release and in the stored incidents, from 0 (identical) to 1
    (disjoint). It is null if there are no stored incidents.
    """
    stored = join_tables(tables).withColumn(
        "day_of_week", weekday_name(col("occur_date"))
    )
    releases, baseline = run_concurrently(
        feed.sparkSession,
        lambda: materialize(
            _value_counts(_build_releases(feed), "now", "quarter_start")
        ),
        lambda: materialize(_value_counts(stored, "was")),
    )
    is_null = col("value.text").isNull()
    count = col("now")
    base_count = col("was")
    null_count = F.sum(when(is_null, base_count).otherwise(0))
    base_totals = baseline.groupBy("field_name").agg(
        F.sum(base_count).alias("all_was"), null_count.alias("null_was")
    )
    # Only eight rows per calendar quarter, so this is safe to broadcast.
    totals = (
        releases.groupBy(*_RELEASE_FIELD_KEYS)
        .agg(F.sum(count).alias("all_now"))
        .join(base_totals, "field_name", "left")
    )

    # The distance is one minus the overlap of the two distributions, so values missing from a release need no
    # row. Shares are cross-multiplied to compare them exactly.
    release_total, base_total = (
        col(name).cast("decimal(18)") for name in ("all_now", "all_was")
    )
    overlap = F.sum(
        least(count * base_total, coalesce(base_count, lit(0)) * release_total)
    )
    denominator = release_total * base_total
    return (
        releases.join(baseline, ["field_name", "value"], "left")
        .join(broadcast(totals), _RELEASE_FIELD_KEYS)
        .groupBy(*_RELEASE_FIELD_KEYS, "all_now", "all_was", "null_was")
        .agg(
            (F.sum(when(is_null, count).otherwise(0)) / col("all_now")).alias(
                "null_share"
            ),
            (col("null_was") / col("all_was")).alias("baseline_null_share"),
            count_if(~is_null & base_count.isNull()).alias("unseen_values"),
            ((denominator - overlap).cast("double") / denominator.cast("double")).alias(
                "distance"
            ),
        )
        .drop("all_was", "null_was")
        .withColumnRenamed("all_now", "record_count")
    )


def _build_releases(feed: DataFrame) -> DataFrame:
    keyed, _ = split_by_key(
        feed.withColumn("quarter_start", trunc(to_date("published_at"), "quarter"))
    )
    latest = keep_last(keyed, ["incident_key", "quarter_start"], ["feed_seq"])
    cleaned = add_calendar_columns(clean_fields(latest, skip=["incident_key"]))
    return build_locations(cleaned, carry=["quarter_start", "hour", "day_of_week"])


def _value_counts(df: DataFrame, count_col: str, *by: str) -> DataFrame:
    """Count the values of each monitored field. ``value`` is wrapped in a struct to make joins null-safe."""
    strings = df.select(*by, *[col(name).cast("string") for name in MONITORED_FIELDS])
    counts = (
        strings.unpivot(list(by), MONITORED_FIELDS, "field_name", "text")
        .groupBy(*by, "field_name", "text")
        .count()
    )
    return counts.select(
        *by, "field_name", struct("text").alias("value"), col("count").alias(count_col)
    )
