"""Stream files from an input directory into a job, or backfill it from a historical table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, percentile_approx
from pyspark.sql.types import StructType

from blotter.streaming.jobs import StreamJob


def read_inbox(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, processing any backlog in bounded batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def split_into_deliveries(
    df: DataFrame, time_col: str, num_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of the non-null ``time_col``, with roughly equal row counts."""
    percentiles = array(
        *[lit(i / num_deliveries) for i in range(1, num_deliveries)]
    ).cast("array<double>")
    quantiles = (
        df.agg(
            percentile_approx(time_col, percentiles, 1000).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        lit(quantile).cast(df.schema[time_col].dataType) for quantile in quantiles
    ]
    deliveries = []
    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        delivery = df if lower_bound is None else df.where(col(time_col) > lower_bound)
        deliveries.append(
            delivery
            if upper_bound is None
            else delivery.where(col(time_col) <= upper_bound)
        )
    return deliveries


def replay(
    job: StreamJob, df: DataFrame, time_col: str, num_deliveries: int = 2
) -> DataFrame:
    """Replay ``df`` through ``job`` in ``num_deliveries`` increments and return the job's result.

    The query stops after each delivery and resumes from its checkpoint for the next, as it does when a
    scheduler starts it once per data release.
    """
    input_dir = f"{job.root}/inbox"
    for delivery in split_into_deliveries(df, time_col, num_deliveries):
        delivery.write.mode("append").parquet(input_dir)
        job.start(read_inbox(job.spark, input_dir, df.schema)).awaitTermination()
    return job.result()
