"""Collapse each key's ordered records into numbered runs of equal values (gaps and islands).

A window partitioned by key would send all records of a hot key to one task. Hot keys are therefore range-bucketed
on the ordering column, runs are computed per bucket, and a small table with one row per bucket merges them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

HOT_KEY_THRESHOLD = 1000
MAX_HOT_KEYS = 1000
NUM_BUCKETS = 1000


@dataclass(frozen=True)
class BucketPlan:
    """The hot keys to bucket and the split points on the ordering column. Neither affects the results."""

    keys: list
    cuts: list[float]


def plan_hot_key_buckets(
    records: DataFrame,
    key_col: str,
    order_col: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> BucketPlan:
    """Plan buckets for the hottest keys at ``order_col`` quantiles. Any omitted hot key has at most 0.1% of records."""
    key_counts = (
        records.groupBy(key_col).count().where(col("count") > hot_key_threshold)
    )
    hot_key_counts = dict(key_counts.orderBy(desc("count"), key_col).take(MAX_HOT_KEYS))
    if not hot_key_counts:
        return BucketPlan([], [])
    num_buckets = min(
        NUM_BUCKETS, sum(hot_key_counts.values()) // hot_key_threshold + 1
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    splits = records.where(col(key_col).isin(list(hot_key_counts))).approxQuantile(
        order_col, probabilities, 0.1 / num_buckets
    )
    return BucketPlan(list(hot_key_counts), sorted(set(splits)))


def compute_value_runs(
    records: DataFrame,
    key_col: str,
    order_col: str,
    value_col: str,
    time_col: str,
    bucket_plan: BucketPlan,
) -> DataFrame:
    """Return one row per run of equal values: the key, a 1-based ``run_no``, ``since``, ``until`` and the value.

    ``since`` is the ``time_col`` of the run's first record; ``until`` is that of the next run, or null. ``value_col``
    must not be null (a struct of nulls is fine). Only a key's first record may have null ``order_col`` and ``time_col``.
    """
    bucket_window = Window.partitionBy(key_col, "slice").orderBy(order_col)
    runs = (
        _assign_buckets(records, key_col, order_col, bucket_plan)
        .withColumn(
            "repeats", col(value_col).eqNullSafe(lag(value_col).over(bucket_window))
        )
        .where(~col("repeats"))
        .withColumns(
            {
                "run_no": row_number().over(bucket_window),
                "since": col(time_col),
                "until": lead(time_col).over(bucket_window),
            }
        )
    )
    if bucket_plan.keys:
        boundaries = _resolve_bucket_boundaries(
            runs.where(col(key_col).isin(bucket_plan.keys)), key_col, value_col
        )
        runs = (
            runs.join(boundaries, [key_col, "slice"], "left")
            .where((col("run_no") > 1) | ~col("continues").eqNullSafe(True))
            .withColumn(
                "run_no", (col("run_no") + coalesce("shift", lit(0))).cast("int")
            )
            .withColumn("until", coalesce("until", "next_since"))
        )
    return runs.select(key_col, "run_no", "since", "until", value_col)


def _assign_buckets(
    records: DataFrame, key_col: str, order_col: str, bucket_plan: BucketPlan
) -> DataFrame:
    if not bucket_plan.keys:
        return records.withColumn("slice", lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bucket_plan.cuts, math.inf],
        inputCol=order_col,
        outputCol="slice",
    )
    is_bucketed = col(key_col).isin(bucket_plan.keys) & col(order_col).isNotNull()
    return bucketizer.transform(records).withColumn(
        "slice", when(is_bucketed, col("slice").cast("int")).otherwise(0)
    )


def _resolve_bucket_boundaries(
    runs: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Per bucket, return whether it continues the previous run, its run number offset and the next run's start."""
    buckets = runs.groupBy(key_col, "slice").agg(
        count("*").alias("runs"),
        min_by(struct(value_col, "since", "until"), "run_no").alias("first"),
        max_by(value_col, "run_no").alias("last_value"),
    )
    key_window = Window.partitionBy(key_col).orderBy("slice")
    later_buckets_window = (
        Window.partitionBy(key_col)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_run = col("first")
    is_continuation = col("continues")
    new_run_start = when(is_continuation, first_run["until"]).otherwise(
        first_run["since"]
    )
    return buckets.withColumn(
        "continues", first_run[value_col].eqNullSafe(lag("last_value").over(key_window))
    ).select(
        key_col,
        "slice",
        "continues",
        (
            F.sum(col("runs") - is_continuation.cast("int")).over(key_window)
            - col("runs")
        ).alias("shift"),
        last(new_run_start, ignorenulls=True)
        .over(later_buckets_window)
        .alias("next_since"),
    )
