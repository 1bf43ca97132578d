"""Run one job per invocation and print its report as a line of JSON.

Credentials are read from environment variables: BLOTTER_APP_TOKEN for the JSON source, and BLOTTER_DB_USER and
BLOTTER_DB_PASSWORD for databases.
"""

from __future__ import annotations

import argparse
import datetime
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.audits import table_totals
from blotter.operators.selection import ALL, Selection
from blotter.plans.dashboard import Dashboard, publish_as_of, publish_dashboard
from blotter.plans.export import append_to_database
from blotter.plans.extract import ARRIVAL_COLUMNS, extract_snapshot, read_raw_snapshot
from blotter.plans.increments import append_new_records, upsert_latest_records
from blotter.plans.load import run_etl
from blotter.plans.reconcile import reconcile_load
from blotter.plans.transform import transform_folder, write_clean_snapshot
from blotter.queries.catalog import QUERIES
from blotter.runtime import new_scratch_path
from blotter.schema import API_PAGES, INCIDENT_FEED
from blotter.session import build_session
from blotter.sources.database import Database
from blotter.sources.paged_api import Endpoint, record_responses
from blotter.sources.tables import overwrite_table
from blotter.sources.targets import Target
from blotter.sources.warehouse import Warehouse
from blotter.streaming.bursts import PrecinctBursts
from blotter.streaming.clean_table import CleanTable
from blotter.streaming.daily_intake import DailyIntake
from blotter.streaming.landing import PageLanding
from blotter.streaming.live_counts import LiveCounts
from blotter.streaming.replay import read_inbox

_STREAM_JOBS = {
    "landing": (PageLanding, API_PAGES),
    "clean": (CleanTable, INCIDENT_FEED),
    "counts": (LiveCounts, INCIDENT_FEED),
    "intake": (DailyIntake, INCIDENT_FEED),
    "bursts": (PrecinctBursts, INCIDENT_FEED),
}

_ARGUMENTS = {
    "source": {
        "help": "http(s) address of the paged JSON source, or a Parquet table of its recorded responses"
    },
    "responses": {"help": "Parquet table of the recorded responses that were loaded"},
    "as_of": {
        "type": datetime.datetime.fromisoformat,
        "help": "publication time, such as 2025-01-01T06:00",
    },
    "raw": {"help": "raw snapshot folder written by extract"},
    "files": {"help": "folder of raw CSV files"},
    "feed": {"help": "Parquet table of published records"},
    "target": {"help": "warehouse folder or JDBC URL"},
    "warehouse": {"help": "warehouse folder"},
    "database": {"help": "JDBC URL"},
    "snapshots": {"help": "folder for the raw and the clean snapshot"},
    "quarantine": {"help": "folder for the incidents that are set aside"},
    "output": {"help": "folder to write"},
    "job": {"choices": _STREAM_JOBS},
    "inbox": {"help": "folder that Parquet files arrive in"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data": {"help": "folder of input tables"},
    "--force": {
        "action": "store_true",
        "help": "reload a target that is loaded already",
    },
    "--strict": {"action": "store_true", "help": "fail on a fractional precinct"},
    "--summary": {
        "help": "summary table of an earlier dashboard of the same data, which saves the join"
    },
    "--year-from": {"type": int},
    "--year-to": {"type": int},
    "--borough": {"default": ALL},
    "--location-label": {
        "default": ALL,
        "help": "Indoors, Outdoors or another stored type",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'"
    },
    "--seed": {"help": "warehouse folder or JDBC URL that the counts job starts from"},
}


def extract(spark: SparkSession, source: str, output: str) -> dict:
    """Write the records of all complete fetches as a raw CSV snapshot."""
    return _extract_metrics(extract_snapshot(_load_responses(spark, source), output))


def clean(spark: SparkSession, raw: str, output: str, strict: bool) -> dict:
    """Clean and deduplicate a raw snapshot into a clean CSV snapshot."""
    return _extract_metrics(
        write_clean_snapshot(
            read_raw_snapshot(spark, raw), output, ARRIVAL_COLUMNS, strict
        )
    )


def transform(spark: SparkSession, files: str, output: str, strict: bool) -> dict:
    """Clean and deduplicate CSV files with different schemas into a clean CSV snapshot."""
    result = transform_folder(spark, files, output, strict)
    return _extract_metrics(result.cleaning) | {"rejected_files": result.rejected_count}


def load(
    spark: SparkSession, source: str, target: str, snapshots: str, force: bool
) -> dict:
    """Extract, clean, load and audit, unless the target is already loaded."""
    return _extract_metrics(
        run_etl(
            lambda: _load_responses(spark, source),
            _open_target(spark, target),
            snapshots,
            force,
        )
    )


def reconcile(spark: SparkSession, responses: str, target: str, output: str) -> dict:
    """Reconcile a load's source records against the target, and fail if the incidents do not match."""
    responses_df = spark.read.schema(API_PAGES).parquet(responses)
    return _extract_metrics(
        reconcile_load(
            responses_df, _open_target(spark, target).tables().incidents, output
        )
    )


def append(spark: SparkSession, feed: str, warehouse: str) -> dict:
    """Append incidents from the feed that are not yet in the warehouse."""
    target = _open_existing_warehouse(spark, warehouse)
    append_new_records(spark.read.schema(INCIDENT_FEED).parquet(feed), target)
    return _collect_table_totals(target)


def merge(spark: SparkSession, feed: str, warehouse: str) -> dict:
    """Upsert new and corrected incidents from the feed into the warehouse."""
    target = _open_existing_warehouse(spark, warehouse)
    upsert_latest_records(spark.read.schema(INCIDENT_FEED).parquet(feed), target)
    return _collect_table_totals(target)


def compact(spark: SparkSession, warehouse: str) -> dict:
    """Compact appends and merges into the main tables, and list the folders that are no longer needed."""
    return {"unused_folders": _open_existing_warehouse(spark, warehouse).compact()}


def export(spark: SparkSession, warehouse: str, database: str, quarantine: str) -> dict:
    """Append the warehouse's tables to a SQL database."""
    target = _connect_database(spark, database)
    quarantined_df = append_to_database(
        _open_existing_warehouse(spark, warehouse).tables(), target, quarantine
    )
    return _collect_table_totals(target) | {"set_aside": quarantined_df.count()}


def dashboard(
    spark: SparkSession,
    target: str,
    output: str,
    summary: str | None,
    **filters: int | str | None,
) -> dict:
    """Publish the dashboard's report, charts, filter options and map sample for the given filters."""
    summary_df = spark.read.parquet(summary) if summary else None
    return _collect_report_metrics(
        publish_dashboard(
            _open_target(spark, target).tables(),
            output,
            Selection(**filters),
            summary_df,
        )
    )


def rewind(
    spark: SparkSession,
    target: str,
    feed: str,
    as_of: datetime.datetime,
    output: str,
    **filters: int | str | None,
) -> dict:
    """Publish the dashboard as of a publication time. The feed must not have been merged into the target."""
    feed_df = spark.read.schema(INCIDENT_FEED).parquet(feed)
    return _collect_report_metrics(
        publish_as_of(
            _open_target(spark, target).tables(),
            feed_df,
            as_of,
            output,
            Selection(**filters),
        )
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    every: str | None,
    seed: str | None,
) -> dict:
    """Run a streaming job on the files in the inbox folder, resuming from its last checkpoint."""
    job_class, schema = _STREAM_JOBS[job]
    streaming_job = job_class(spark, output)
    if seed:
        if not isinstance(streaming_job, LiveCounts):
            raise SystemExit("--seed applies to the counts job only")
        streaming_job.seed(_open_target(spark, seed).tables())
    streaming_job.start(read_inbox(spark, inbox, schema), every).awaitTermination()
    return {"job": job, "output": output}


def query(spark: SparkSession, name: str, data: str, output: str) -> dict:
    """Run a predefined query and write its result as a Parquet table."""
    return {"rows": overwrite_table(QUERIES[name](spark, data), output).count()}


_COMMANDS: dict[Callable[..., dict], tuple[str, ...]] = {
    extract: ("source", "output"),
    clean: ("raw", "output", "--strict"),
    transform: ("files", "output", "--strict"),
    load: ("source", "target", "snapshots", "--force"),
    reconcile: ("responses", "target", "output"),
    append: ("feed", "warehouse"),
    merge: ("feed", "warehouse"),
    compact: ("warehouse",),
    export: ("warehouse", "database", "quarantine"),
    dashboard: (
        "target",
        "output",
        "--summary",
        "--year-from",
        "--year-to",
        "--borough",
        "--location-label",
    ),
    rewind: (
        "target",
        "feed",
        "as_of",
        "output",
        "--year-from",
        "--year-to",
        "--borough",
        "--location-label",
    ),
    stream: ("job", "inbox", "output", "--every", "--seed"),
    query: ("name", "data", "output"),
}


def _load_responses(spark: SparkSession, source: str) -> DataFrame:
    if not source.startswith(("http://", "https://")):
        return spark.read.schema(API_PAGES).parquet(source)
    endpoint = Endpoint(source, token=os.environ.get("BLOTTER_APP_TOKEN"))
    return record_responses(spark, endpoint, new_scratch_path(spark, "responses"))


def _connect_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        "user": os.environ.get("BLOTTER_DB_USER"),
        "password": os.environ.get("BLOTTER_DB_PASSWORD"),
    }
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.exists():
        raise SystemExit(f"nothing has been loaded into {root}")
    return warehouse


def _open_target(spark: SparkSession, path_or_url: str) -> Target:
    return (
        _connect_database(spark, path_or_url)
        if path_or_url.startswith("jdbc:")
        else Warehouse(spark, path_or_url)
    )


def _collect_table_totals(target: Target) -> dict:
    return table_totals(target.tables()).first().asDict()


def _collect_report_metrics(result: Dashboard) -> dict:
    return _extract_metrics(result) | dict(
        result.report.where("panel = 'kpi'").select("label", "amount").collect()
    )


def _extract_metrics(result: object) -> dict:
    """Return the non-DataFrame fields of a job result as a dict."""
    values = {field.name: getattr(result, field.name) for field in fields(result)}
    return {
        name: value
        for name, value in values.items()
        if not isinstance(value, DataFrame)
    }


def _overwrites_input(output: str, **options: object) -> bool:
    input_paths = [
        options[name]
        for name in ("source", "raw", "files", "inbox", "data")
        if name in options
    ]
    return os.path.normpath(output) in map(os.path.normpath, input_paths)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    if "output" in options and _overwrites_input(**options):
        raise SystemExit("the output folder is also an input")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    print(
        json.dumps(
            handler(build_session(f"blotter {handler.__name__}"), **options),
            default=str,
        )
    )
