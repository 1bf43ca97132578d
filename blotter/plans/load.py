"""Full loads of raw records or paginated responses into a warehouse or database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from blotter.operators.audits import table_totals
from blotter.operators.modeling import assign_location_ids, split_tables
from blotter.plans.extract import ARRIVAL_COLUMNS, extract_snapshot
from blotter.plans.transform import CleaningResult, clean_and_store
from blotter.runtime import pin
from blotter.sources.snapshots import write_snapshot
from blotter.sources.targets import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a run (``loaded``, ``skipped`` or ``no_records``) and the target's resulting counts."""

    outcome: str
    incident_count: int = 0
    location_count: int = 0
    borough_count: int = 0
    precinct_count: int = 0
    raw_rows: int = 0
    clean_rows: int = 0
    failed_fetches: int = 0


def _build_load_report(target: Target, outcome: str, **metrics: int) -> LoadReport:
    totals = table_totals(target.tables()).first().asDict() if target.exists() else {}
    report = LoadReport(outcome, **totals, **metrics)
    log.info("%s", report)
    return report


def _store(cleaning: CleaningResult, target: Target, **metrics: int) -> LoadReport:
    null_key_records = cleaning.clean.where(col("incident_key").isNull())
    target.replace(
        split_tables(assign_location_ids(cleaning.clean)), set_aside=null_key_records
    )
    return _build_load_report(
        target,
        "loaded",
        raw_rows=cleaning.raw_rows,
        clean_rows=cleaning.clean_rows,
        **metrics,
    )


def load_records(
    records: DataFrame,
    target: Target,
    order_by: Sequence[str] = ("seq",),
    force: bool = False,
) -> LoadReport:
    """Clean raw records and overwrite both tables, quarantining the null-key record left after deduplication.

    Safe to rerun: if the target is already loaded, the load is skipped without reading ``records``,
    unless ``force`` requests a full refresh.
    """
    if not force and target.is_loaded():
        return _build_load_report(target, "skipped")
    return _store(clean_and_store(records, order_by, pin), target)


def run_etl(
    fetch: Callable[[], DataFrame],
    target: Target,
    snapshot_dir: str,
    force: bool = False,
) -> LoadReport:
    """Extract, clean, load and audit, writing ``raw`` and ``clean`` CSV snapshots under ``snapshot_dir``.

    ``fetch`` returns the paginated responses. It is not called if the target is already loaded, unless ``force``
    is set. An empty source leaves the tables unchanged.
    """
    if not force and target.is_loaded():
        return _build_load_report(target, "skipped")
    extraction = extract_snapshot(fetch(), f"{snapshot_dir}/raw")
    if extraction.row_count == 0:
        return _build_load_report(
            target, "no_records", failed_fetches=extraction.failed_fetch_count
        )
    cleaning = clean_and_store(extraction.snapshot, ARRIVAL_COLUMNS, pin)
    write_snapshot(cleaning.clean, f"{snapshot_dir}/clean")
    return _store(cleaning, target, failed_fetches=extraction.failed_fetch_count)
