"""Incremental loads: apply a feed batch to the warehouse, writing only new or updated records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from blotter.operators.cleaning import finish_cleaning, split_by_key
from blotter.operators.dedup import keep_first, keep_last
from blotter.operators.joins import semi_join_batch
from blotter.operators.modeling import assign_location_ids, split_tables
from blotter.runtime import materialize, pin, run_concurrently
from blotter.schema import INCIDENTS, LOCATIONS, Tables
from blotter.sources.warehouse import Warehouse

_KEY_COLUMNS = ["incident_key"]
_ORDER_COLUMNS = ["feed_seq"]


def get_max_location_id(tables: Tables) -> int:
    """Return the maximum ``location_id`` across both tables, or 0 if there is none."""
    ids = tables.locations.select("location_id").union(
        tables.incidents.select("location_id")
    )
    return ids.agg(coalesce(F.max("location_id"), lit(0))).first()[0]


def _build_increment(records: DataFrame, existing: Tables) -> tuple[Tables, int]:
    """Return feed records as rows for both tables, and the maximum existing ``location_id``. New IDs start after it."""
    cleaned_records, max_location_id = run_concurrently(
        records.sparkSession,
        lambda: pin(finish_cleaning(records, _ORDER_COLUMNS)),
        lambda: get_max_location_id(existing),
    )
    return (
        split_tables(
            assign_location_ids(cleaned_records, start=max_location_id + 1),
            carry=_ORDER_COLUMNS,
        ),
        max_location_id,
    )


def get_tables_as_of(
    existing: Tables, feed: DataFrame, as_of: datetime.datetime
) -> Tables:
    """Return the tables with feed records published up to ``as_of`` merged in, without modifying ``existing``."""
    keyed_records, _ = split_by_key(
        feed.where(col("published_at") <= lit(as_of.isoformat()).cast("timestamp_ntz"))
    )
    updates, _ = _build_increment(
        keep_last(keyed_records, _KEY_COLUMNS, _ORDER_COLUMNS), existing
    )
    unchanged_incidents = existing.incidents.join(
        updates.incidents, _KEY_COLUMNS, "left_anti"
    )
    return Tables(
        unchanged_incidents.select(*INCIDENTS.names).union(
            updates.incidents.select(*INCIDENTS.names)
        ),
        existing.locations.select(*LOCATIONS.names).union(updates.locations),
    )


def append_new_records(feed: DataFrame, warehouse: Warehouse) -> Tables:
    """Append the earliest feed record for each incident not yet stored, and return the inserted rows.

    Idempotent: existing rows are never updated, and replaying the same feed inserts nothing.
    """
    existing = warehouse.tables()
    keyed_records, null_key_records = split_by_key(feed)
    first_records = materialize(keep_first(keyed_records, _KEY_COLUMNS, _ORDER_COLUMNS))
    new_records = first_records.join(
        semi_join_batch(existing.incidents, first_records, "incident_key"),
        _KEY_COLUMNS,
        "left_anti",
    )
    inserts, max_location_id = _build_increment(new_records, existing)
    warehouse.append(inserts, set_aside=null_key_records.distinct())
    return Tables(
        *[
            table.where(col("location_id") > max_location_id)
            for table in warehouse.tables()
        ]
    )


def upsert_latest_records(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest feed record for each incident, giving each its own location row.

    Merged incidents store their ``feed_seq``, so replayed or late batches never overwrite newer data
    and batches can be applied in any order.
    """
    existing = warehouse.tables()
    keyed_records, null_key_records = split_by_key(feed)
    latest_records = keep_last(keyed_records, _KEY_COLUMNS, _ORDER_COLUMNS)
    if "feed_seq" in existing.incidents.columns:
        applied_versions = existing.incidents.where(col("feed_seq").isNotNull())
        applied_versions = applied_versions.select(
            "incident_key", col("feed_seq").alias("applied_seq")
        )
        is_newer = col("applied_seq").isNull() | (col("feed_seq") > col("applied_seq"))
        latest_records = (
            latest_records.join(applied_versions, _KEY_COLUMNS, "left")
            .where(is_newer)
            .drop("applied_seq")
        )
    updates, _ = _build_increment(latest_records, existing)
    warehouse.merge(updates, set_aside=null_key_records.distinct())
