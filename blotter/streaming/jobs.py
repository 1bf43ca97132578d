"""Base classes for streaming jobs, providing per-job directories, checkpointing and exactly-once output."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.runtime import configured
from blotter.sources.folders import Folder
from blotter.sources.versions import Version

# Compact once a table has this many parts that each cover the same number of batches.
COMPACTION_THRESHOLD = 64

# Keys must never expire, so keep state on disk instead of the heap and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


def current_batch_timestamp() -> Column:
    """Return the micro-batch start time, which identifies the batch and is stable across retries."""
    return current_timestamp()


class StreamJob(ABC):
    """A streaming query with its output and checkpoint under ``root``. Restarts resume from the checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/_checkpoint"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at ``trigger_interval``, such as ``1 minute``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides are only needed during start().
        with _START_LOCK, configured(stream.sparkSession, STATE_STORE_SETTINGS):
            return writer.start()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""


class TableJob(StreamJob):
    """A job that applies each batch to its tables in a single commit, making retries idempotent."""

    output_mode = "append"
    parts_before_compaction = COMPACTION_THRESHOLD

    # Append-only tables that gain one part per batch, mapped to their partition columns.
    growing_tables: Mapping[str, Sequence[str]] = {}

    def latest(self) -> Version:
        """Return the latest committed version of the job's tables."""
        return Version.latest(self.spark, self.root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def update(self, tables: Version, batch: DataFrame) -> Version:
        """Write the changes from a prepared batch and return the version to commit."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as retries.
        if self.latest().batch_id >= 0 and not Folder(
            self.spark, self.checkpoint
        ).paths("offsets"):
            raise FileNotFoundError(
                f"{self.checkpoint} is missing; restore it, or start the job in a new folder"
            )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a prepared batch to the tables unless it has already been committed."""
        tables = self.latest()
        if batch_id <= tables.batch_id:
            # Already committed, but the batch must still be consumed for upstream state to advance.
            batch.write.format("noop").mode("append").save()
            return
        self._compacted(self.update(tables, batch), batch_id + 1).commit(batch_id)

    def _compacted(self, tables: Version, num_batches: int) -> Version:
        """Apply tiered compaction, so each row is rewritten a logarithmic number of times."""
        while num_batches % self.parts_before_compaction == 0:
            for table, partition_by in self.growing_tables.items():
                tables = tables.merge_newest(
                    table, self.parts_before_compaction, partition_by
                )
            num_batches //= self.parts_before_compaction
        return tables
