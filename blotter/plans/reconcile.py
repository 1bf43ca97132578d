"""Reconcile the records received by a full load against the incident table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from blotter.operators.cleaning import clean_key
from blotter.operators.joins import join_salted
from blotter.plans.extract import ARRIVAL_COLUMNS
from blotter.runtime import MaterializationScope, run_concurrently
from blotter.sources.fetches import trace_parsed_pages
from blotter.sources.json_pages import KEY_COLUMN, explode_map_records, parse_responses
from blotter.sources.tables import overwrite_table

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the incident table does not match the records expected from the responses."""


@dataclass(frozen=True)
class ReconciliationResult:
    """Received records with their load status (``fate``), keys received but never loaded, and summary counts."""

    records: DataFrame
    never_loaded: DataFrame
    fates: dict[str, int]
    bad_responses: int


def reconcile_load(
    responses: DataFrame, incidents: DataFrame, output_dir: str
) -> ReconciliationResult:
    """Overwrite the ``records`` and ``never_loaded`` tables under ``output_dir`` and reconcile with ``incidents``.

    A record's load status (``fate``) is the first match among ``repeated_page``, ``failed_fetch``, ``unread_page``,
    ``keyless``, ``duplicate`` and ``loaded``. ``kept_response_id`` and ``kept_record_no`` identify the loaded
    record with the same key.
    """
    with MaterializationScope(responses.sparkSession) as scope:
        parsed_responses = scope.store(parse_responses(responses).drop("body"))
        page_status = trace_parsed_pages(parsed_responses)
        records = overwrite_table(
            _with_load_status(
                scope.store(_get_received_records(parsed_responses, page_status))
            ),
            f"{output_dir}/records",
        )

    expected_keys = records.where(col("fate") == "loaded").select(
        "incident_key", lit(1).alias("surplus")
    )
    deltas_by_key = expected_keys.union(
        incidents.select("incident_key", lit(-1))
    ).groupBy("incident_key")
    unloaded_keys = (
        records.where("incident_key IS NOT NULL AND kept_response_id IS NULL")
        .select("incident_key")
        .distinct()
    )
    mismatch_count, never_loaded, status_counts, (bad_response_count,) = (
        run_concurrently(
            responses.sparkSession,
            deltas_by_key.agg(F.sum("surplus").alias("surplus"))
            .where(col("surplus") != 0)
            .count,
            lambda: overwrite_table(unloaded_keys, f"{output_dir}/never_loaded"),
            lambda: dict(records.groupBy("fate").count().collect()),
            page_status.selectExpr("coalesce(sum(bad_responses), 0)").first,
        )
    )
    log.info(
        "records by fate: %s; %d responses were bad", status_counts, bad_response_count
    )
    if mismatch_count:
        raise ReconciliationError(
            f"{mismatch_count} keys differ between the received records and the incident table"
        )
    return ReconciliationResult(
        records, never_loaded, status_counts, bad_response_count
    )


def _get_received_records(
    parsed_responses: DataFrame, page_status: DataFrame
) -> DataFrame:
    """Return the records from all valid responses, setting ``fate`` on those excluded before deduplication."""
    records = clean_key(
        explode_map_records(
            parsed_responses, ["response_id", "fetch_id", "page_no"], KEY_COLUMN
        )
    )
    exclusion_reason = (
        when(col("response_id") != col("first_id"), "repeated_page")
        .when(~col("complete"), "failed_fetch")
        .when(~col("is_read"), "unread_page")
        .when(col("incident_key").isNull(), "keyless")
    )
    joined_records = records.join(
        page_status.withColumnRenamed("response_id", "first_id"),
        ["fetch_id", "page_no"],
    )
    return joined_records.select(
        "response_id", *ARRIVAL_COLUMNS, "incident_key", exclusion_reason.alias("fate")
    )


def _with_load_status(records: DataFrame) -> DataFrame:
    arrival_order = struct(*ARRIVAL_COLUMNS, "response_id")
    first_arrivals = (
        records.where(col("fate").isNull())
        .groupBy("incident_key")
        .agg(F.min(arrival_order).alias("kept"))
    )
    return join_salted(
        records, first_arrivals, "incident_key", arrival_order, "left"
    ).select(
        "response_id",
        "record_no",
        "fetch_id",
        "incident_key",
        coalesce(
            "fate", when(arrival_order == col("kept"), "loaded").otherwise("duplicate")
        ).alias("fate"),
        col("kept.response_id").alias("kept_response_id"),
        col("kept.record_no").alias("kept_record_no"),
    )
