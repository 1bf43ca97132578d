"""Ingest JSON responses into a landing table of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from blotter.schema import API_PAGES, INT, SOURCE_FIELDS, TEXT
from blotter.sources.json_pages import SOURCE_COLUMNS, parse_responses, explode_records
from blotter.streaming.jobs import StreamJob

_LANDING_SCHEMA = StructType(
    [
        *API_PAGES,
        StructField("record_no", INT),
        *[StructField(name, TEXT) for name in (*SOURCE_FIELDS, "outcome")],
    ]
)


class PageLanding(StreamJob):
    """Append records from valid responses to one partition, and quarantine invalid responses intact in another.

    A single file sink lets each body be parsed once and commits both partitions atomically, exactly once.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_valid = col("records").isNotNull()
        responses = parse_responses(stream, SOURCE_COLUMNS).withColumns(
            {
                "outcome": when(is_valid, "landed").otherwise("quarantined"),
                "body": when(~is_valid, col("body")),
            }
        )
        exploded_df = explode_records(
            responses, [*API_PAGES.names, "outcome"], keep_empty=True
        )
        output_df = exploded_df.where(
            col("record_no").isNotNull() | (col("outcome") == "quarantined")
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", f"{self.root}/landing")
        )

    def _with_outcome(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(_LANDING_SCHEMA)
            .parquet(f"{self.root}/landing")
            .where(col("outcome") == outcome)
        )

    def result(self) -> DataFrame:
        return self._with_outcome("landed").select(
            "response_id", "record_no", "fetch_id", "page_no", *SOURCE_FIELDS
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid responses as received."""
        return self._with_outcome("quarantined").select(*API_PAGES.names)
