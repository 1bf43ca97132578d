"""Maintain a cleaned, deduplicated table of the published feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from blotter.functions.columns import named
from blotter.functions.text import tidy_or_null
from blotter.operators.cleaning import add_calendar_columns, clean_fields, split_by_key
from blotter.operators.dedup import keep_first
from blotter.runtime import MaterializationScope
from blotter.sources.versions import Version
from blotter.streaming.jobs import TableJob, current_batch_timestamp

_KEY, _ORDER = ["incident_key"], ["feed_seq"]


class CleanTable(TableJob):
    """Clean and deduplicate incidents, keeping the lowest ``feed_seq`` per key regardless of arrival order.

    A key may recur years later, so the state store retains each key's first record indefinitely. Each batch looks
    up only its own keys and appends only new records, without reading the table. The rare out-of-order record
    that supersedes an existing row is flagged with ``displaces`` and takes precedence at read time.
    """

    output_mode = "update"
    growing_tables = {"clean": ("displaces",), "quarantine": ()}

    def prepare(self, stream: DataFrame) -> DataFrame:
        delivery = struct(
            "feed_seq",
            current_batch_timestamp().alias("batch"),
            struct(*map(named, stream.columns)).alias("row"),
        )
        deliveries = stream.select(
            tidy_or_null(col("incident_key")).alias("key"), delivery.alias("delivery")
        )
        # Group null-key records by feed_seq so that each is quarantined exactly once.
        fallback_key = when(col("key").isNull(), col("delivery.feed_seq")).alias(
            "keyless_seq"
        )
        earliest_df = deliveries.groupBy("key", fallback_key).agg(
            F.min("delivery").alias("first"),
            (F.min("delivery.batch") != F.max("delivery.batch")).alias("displaces"),
        )
        return earliest_df.where(
            col("first.batch") == current_batch_timestamp()
        ).select("first.row.*", "displaces")

    def update(self, tables: Version, batch: DataFrame) -> Version:
        with MaterializationScope(self.spark) as scope:
            valid_df, missing_key_df = split_by_key(scope.store(batch))
            return tables.together(
                lambda version: version.append(
                    "quarantine", missing_key_df.drop("displaces")
                ),
                lambda version: version.append(
                    "clean",
                    add_calendar_columns(clean_fields(valid_df, skip=_KEY)),
                    ["displaces"],
                ),
            )

    def result(self) -> DataFrame:
        df = self.latest().read("clean")
        late_df = df.where(col("displaces"))
        unchanged_df = df.where(~col("displaces")).join(
            late_df.select(*_KEY), _KEY, "left_anti"
        )
        return (
            keep_first(late_df, _KEY, _ORDER)
            .unionByName(unchanged_df)
            .drop("displaces")
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated records quarantined for a missing key."""
        return self.latest().read("quarantine")
