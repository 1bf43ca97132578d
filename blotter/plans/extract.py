"""Extract paginated JSON responses into a raw CSV snapshot."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from blotter.runtime import MaterializationScope, run_concurrently
from blotter.schema import CALENDAR_FIELDS, SOURCE_FIELDS
from blotter.sources.fetches import summarize_fetches, trace_parsed_pages
from blotter.sources.json_pages import (
    map_keys_to_columns,
    explode_map_records,
    parse_responses,
)
from blotter.sources.snapshots import (
    OTHER_FIELDS,
    select_most_frequent_names,
    header_of,
    read_snapshot,
    write_snapshot,
)

log = logging.getLogger(__name__)

# Snapshot columns that define arrival order.
ARRIVAL_COLUMNS = ("fetch_id", "page_no", "record_no")


@dataclass(frozen=True)
class ExtractionResult:
    """The written snapshot and the failed fetches excluded from it, each with the page to resume from."""

    snapshot: DataFrame
    row_count: int
    headers: list[str]
    failed_fetches: DataFrame
    failed_fetch_count: int


def extract_snapshot(responses: DataFrame, path: str) -> ExtractionResult:
    """Overwrite the raw snapshot at ``path`` with the records from all complete fetches.

    The snapshot contains ``ARRIVAL_COLUMNS``, the source fields and one column per extra JSON key. If extra keys
    exceed ``MOST_EXTRA_COLUMNS``, the least frequent share the ``OTHER_FIELDS`` column. Each body is parsed once.
    """
    with MaterializationScope(responses.sparkSession) as scope:
        parsed_responses = scope.store(parse_responses(responses).drop("body"))
        page_status = trace_parsed_pages(parsed_responses)
        failed_fetches = summarize_fetches(page_status).where(
            col("outcome") == "failed"
        )
        valid_pages = page_status.where("complete AND is_read")
        extra_keys = valid_pages.select(explode("keys").alias("name")).where(
            ~col("name").isin(*SOURCE_FIELDS)
        )
        (top_keys, has_other_fields), (row_count,), failed_count = run_concurrently(
            responses.sparkSession,
            lambda: select_most_frequent_names(extra_keys),
            valid_pages.selectExpr("coalesce(sum(record_count), 0)").first,
            failed_fetches.count,
        )
        columns = map_keys_to_columns(
            top_keys, reserved=(*ARRIVAL_COLUMNS, *CALENDAR_FIELDS, OTHER_FIELDS)
        )
        pages = parsed_responses.join(
            valid_pages.select("response_id"), "response_id", "left_semi"
        )
        snapshot = write_snapshot(
            explode_map_records(
                pages, ["fetch_id", "page_no"], columns, has_other_fields
            ),
            path,
        )
    headers = [header_of(name) for name in snapshot.columns]
    log.info(
        "extracted %d rows with columns %s; %d fetches failed",
        row_count,
        headers,
        failed_count,
    )
    return ExtractionResult(snapshot, row_count, headers, failed_fetches, failed_count)


def read_raw_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot written by ``extract_snapshot``, with ``ARRIVAL_COLUMNS`` as bigints and the rest as strings."""
    return read_snapshot(spark, path).withColumns(
        {name: col(name).cast("bigint") for name in ARRIVAL_COLUMNS}
    )
