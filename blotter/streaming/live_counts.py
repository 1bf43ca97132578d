"""Incrementally update the dashboard's counts as incidents are added and corrected."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, struct, year

from blotter.operators.charts import count_by
from blotter.operators.cleaning import clean_keyed_records
from blotter.operators.panels import FILTER_COLUMNS
from blotter.operators.selection import analysis_view
from blotter.schema import Tables
from blotter.sources.versions import Version
from blotter.streaming.jobs import TableJob, current_batch_timestamp


class LiveCounts(TableJob):
    """Count incidents by year, borough and location type, using the latest record for each incident.

    Streaming aggregations do not support retractions, so the state store tracks each key's group, with one small
    entry per batch containing that key. Each batch looks up only its own keys and applies the resulting deltas
    to the counts. Existing incidents are loaded into state with the first batch.
    """

    output_mode = "update"

    def seed(self, initial_tables: Tables) -> LiveCounts:
        """Initialize the counts from existing incidents. No-op if the job already has tables."""
        tables = self.latest()
        if "counts" not in tables:
            tables = tables.append(
                "seed",
                analysis_view(initial_tables).select("incident_key", *FILTER_COLUMNS),
            )
            tables.append(
                "counts", count_by(tables.read("seed"), *FILTER_COLUMNS)
            ).commit()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        cleaned_df = clean_keyed_records(stream).withColumn("year", year("occur_date"))
        latest_df = _get_latest_in_batch(
            cleaned_df.select("incident_key", "feed_seq", *FILTER_COLUMNS)
        )
        entries = latest_df.withColumn("batch", current_batch_timestamp())
        tables = self.latest()
        if "seed" in tables:
            seed_reader = self.spark.readStream.schema(tables.read("seed").schema)
            entries = entries.unionByName(
                seed_reader.parquet(*tables.paths("seed")), allowMissingColumns=True
            )
        entry_struct = struct(
            "feed_seq", "batch", struct(*FILTER_COLUMNS).alias("group")
        )
        history_df = entries.groupBy("incident_key").agg(
            collect_list(entry_struct).alias("entries")
        )

        def is_prior_entry(entry: Column) -> Column:
            return ~entry["batch"].eqNullSafe(current_batch_timestamp())

        old_group = array_max(F.filter("entries", is_prior_entry))["group"]
        new_group = array_max("entries")["group"]
        return history_df.select(old_group.alias("old"), new_group.alias("new")).where(
            "NOT old <=> new"
        )

    def update(self, tables: Version, batch: DataFrame) -> Version:
        deltas = batch.selectExpr(
            "stack(2, old, -1L, new, 1L) AS (group, incident_count)"
        )
        deltas = deltas.select("group.*", "incident_count").dropna()
        counts = (
            deltas.unionByName(tables.read("counts", if_absent=deltas.schema))
            .groupBy(*FILTER_COLUMNS)
            .agg(F.sum("incident_count").alias("incident_count"))
        )
        return tables.overwrite("counts", counts.where(col("incident_count") > 0))

    def result(self) -> DataFrame:
        return self.latest().read("counts")


def _get_latest_in_batch(stream: DataFrame) -> DataFrame:
    """Keep the row with the highest ``feed_seq`` per key in each batch, deduplicating before and after the shuffle.

    This stops a hot key from filling the state store without a second aggregation, which the stream does not allow.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sorted_table = pa.Table.from_batches(batches).sort_by(
                [("feed_seq", "descending")]
            )
            keys = sorted_table["incident_key"].combine_chunks()
            yield from sorted_table.take(pc.index_in(keys.unique(), keys)).to_batches()

    reduced_df = stream.mapInArrow(deduplicate_partition, stream.schema)
    return reduced_df.repartition("incident_key").mapInArrow(
        deduplicate_partition, stream.schema
    )
