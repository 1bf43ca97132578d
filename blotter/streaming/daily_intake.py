"""Monitor daily record volume and publication delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, when

from blotter.operators.cleaning import clean_fields
from blotter.sources.versions import Version
from blotter.streaming.jobs import TableJob, current_batch_timestamp

LATE_AFTER_DAYS = 30

_GROUP_KEY = ("published_date", "boro")


class DailyIntake(TableJob):
    """Count total, undated and late records per publication date and borough.

    There is no watermark, because rows arrive months out of order and none may be dropped. The state store holds
    a narrow row per ``feed_seq`` to detect redeliveries, and each batch adds its new records to the running totals.
    """

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        published_date = to_date("published_at").alias("published_date")
        delay = datediff(published_date, "occur_date").alias("delay")
        return _deduplicate_deliveries(
            clean_fields(stream).select("feed_seq", published_date, "boro", delay)
        )

    def update(self, tables: Version, batch: DataFrame) -> Version:
        delay = col("delay")
        conditions = {
            "record_count": lit(True),
            "undated_count": delay.isNull(),
            "late_count": delay > LATE_AFTER_DAYS,
        }
        indicator_cols = [
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ]
        increments = batch.select(
            *_GROUP_KEY, *indicator_cols, delay.alias("max_delay_days")
        )
        totals = (
            increments.unionByName(tables.read("daily", if_absent=increments.schema))
            .groupBy(*_GROUP_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in conditions],
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        return tables.overwrite("daily", totals)

    def result(self) -> DataFrame:
        return self.latest().read("daily")


def _deduplicate_deliveries(stream: DataFrame) -> DataFrame:
    """Emit each ``feed_seq`` once, in the batch where it first arrives. Requires the ``update`` output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation combines duplicates
    before the shuffle.
    """
    agg_exprs = [
        F.min(name).alias(name) for name in stream.columns if name != "feed_seq"
    ]
    is_first = (F.min("batch") == F.max("batch")).alias("is_first")
    deliveries = (
        stream.withColumn("batch", current_batch_timestamp())
        .groupBy("feed_seq")
        .agg(*agg_exprs, is_first)
    )
    return deliveries.where("is_first").drop("is_first")
