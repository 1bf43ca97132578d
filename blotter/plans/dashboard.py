"""Compute the dashboard for a filter selection and publish it as small tables."""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from blotter.functions.columns import create_label_table
from blotter.operators import panels
from blotter.operators.selection import (
    DEFAULT_SELECTION,
    MAP_SAMPLE_SIZE,
    Selection,
    analysis_view,
    is_geocoded,
    map_sample,
)
from blotter.plans.increments import get_tables_as_of
from blotter.plans.load import load_records
from blotter.runtime import run_concurrently
from blotter.schema import Tables
from blotter.sources.tables import overwrite_table
from blotter.sources.targets import Target, is_filled

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """The published dashboard tables. ``report`` holds each metric as a ``(panel, label, amount)`` row."""

    is_loaded: bool
    report: DataFrame
    charts: DataFrame
    filter_options: DataFrame
    map_sample: DataFrame
    summary: DataFrame


def build_summary(tables: Tables) -> DataFrame:
    """Pre-aggregate panel counts by year, borough and location type into a small table that serves any selection."""
    # Compute the geocoded flag before the join to avoid shuffling the coordinates.
    locations = tables.locations.withColumn("geocoded", is_geocoded())
    view = analysis_view(
        Tables(tables.incidents, locations), carry=["geocoded"]
    ).fillna(False, ["geocoded"])
    return panels.count_by_panel(view, by=[*panels.FILTER_COLUMNS, "geocoded"])


def publish_dashboard(
    tables: Tables,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    summary: DataFrame | None = None,
) -> Dashboard:
    """Compute the dashboard and overwrite one table per component under ``output_dir``.

    Only the summary requires joining the stored tables in full. If they are unchanged, pass the ``summary``
    from a previous dashboard to publish another selection without repeating that join.
    """

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(df, f"{output_dir}/{table_name}")

    spark = tables.incidents.sparkSession
    summary, is_loaded = run_concurrently(
        spark,
        lambda: (
            publish("summary", build_summary(tables)) if summary is None else summary
        ),
        lambda: is_filled(tables.incidents),
    )
    log.info("the incident table %s loaded", "is" if is_loaded else "is not yet")
    # Selections filter on whole years, so January 1 can represent every date in its year.
    summary_with_date = summary.withColumn("occur_date", expr("make_date(year, 1, 1)"))
    counts = summary_with_date.withColumn("selected", selection.matches())
    chart_counts = panels.charts(counts.where("selected"))
    sample, report, charts, options = run_concurrently(
        spark,
        lambda: publish(
            "map_sample",
            map_sample(tables, selection, at_least=_count_map_points(counts)),
        ),
        lambda: publish(
            "report",
            _build_kpi_rows(counts).union(
                chart_counts.select("chart", "label", "incident_count")
            ),
        ),
        lambda: publish("charts", chart_counts),
        lambda: publish(
            "filter_options", panels.filter_options(panels.roll_up_counts(counts))
        ),
    )
    return Dashboard(is_loaded, report, charts, options, sample, summary)


def publish_as_of(
    tables: Tables,
    feed: DataFrame,
    as_of: datetime.datetime,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
) -> Dashboard:
    """Publish a point-in-time dashboard that includes feed records published up to ``as_of``."""
    return publish_dashboard(
        get_tables_as_of(tables, feed, as_of), output_dir, selection
    )


def load_and_publish(
    records: DataFrame,
    target: Target,
    output_dir: str,
    selection: Selection = DEFAULT_SELECTION,
) -> Dashboard:
    """Load raw records unless the target is already loaded, then publish the dashboard from its tables."""
    load_records(records, target)
    return publish_dashboard(target.tables(), output_dir, selection)


def _count_map_points(counts: DataFrame) -> int:
    """Count the selected geocoded incidents. Each has a year, so the year panel counts it exactly once."""
    geocoded_counts = counts.where("selected AND geocoded AND panel = 'year'")
    return geocoded_counts.agg(F.sum("incident_count")).first()[0] or 0


def _report_row(panel: str, label: str | Column, amount: Column) -> Column:
    return struct(
        lit(panel).alias("panel"), lit(label).alias("label"), amount.alias("amount")
    )


def _build_total_rows(panel: str) -> list[Column]:
    total_columns = {
        "incidents": "incident_count",
        "boroughs": "borough_count",
        "precincts": "precinct_count",
    }
    return [
        _report_row(panel, label, col(column))
        for label, column in total_columns.items()
    ]


def _build_kpi_rows(counts: DataFrame) -> DataFrame:
    """Build the non-chart report rows: dataset, selection and map totals, plus the peak hour and month."""
    scope = col("scope")
    selected = col("selected")
    scopes = {
        "dataset": lit(True),
        "selection": selected,
        "map": selected & col("geocoded"),
    }
    matching_scopes = array_compact(
        array(*[when(condition, name) for name, condition in scopes.items()])
    )
    scope_counts = panels.roll_up_counts(
        counts.withColumn("scope", explode(matching_scopes)), by=["scope"]
    )

    peak_rows = [
        _report_row(peak, col(peak), col(f"{peak}_count"))
        for peak in ("peak_hour", "peak_month")
    ]
    report_rows = (
        when(scope == "dataset", array(*_build_total_rows("dataset")))
        .when(scope == "selection", array(*_build_total_rows("kpi"), *peak_rows))
        .otherwise(
            array(
                _report_row(
                    "kpi", "map_points", least("incident_count", lit(MAP_SAMPLE_SIZE))
                )
            )
        )
    )
    return panels.compute_kpis(
        scope_counts, create_label_table(counts.sparkSession, "scope", scopes)
    ).select(inline(report_rows))
