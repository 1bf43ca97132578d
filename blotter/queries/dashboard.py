"""Dashboard queries over the warehouse tables: the analysis view, filters, KPIs and charts.

Unless a query accepts or reads a different selection, it uses the default: all incidents with a non-null date,
borough and location type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.functions.dates import MONTH_NAMES, WEEKDAY_NAMES
from blotter.operators import charts, panels, selection
from blotter.operators.selection import DEFAULT_SELECTION, Selection
from blotter.plans.dashboard import publish_dashboard
from blotter.runtime import new_scratch_path
from blotter.sources.tables import read_warehouse_tables, read_table, overwrite_table

BROOKLYN_INDOORS = Selection(
    year_from=2015, year_to=2020, borough="Brooklyn", location_label="Indoors"
)

_PEAK_COUNTS = ("peak_hour_count", "peak_month_count")


def _read_selected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.select_incidents(read_warehouse_tables(spark, data_dir))


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all incidents to their locations and recompute year, month name and weekday from the date."""
    return selection.analysis_view(read_warehouse_tables(spark, data_dir))


def filter_selection(
    spark: SparkSession, data_dir: str, chosen: Selection = BROOKLYN_INDOORS
) -> DataFrame:
    """Filter incidents by year range, borough and location type."""
    return selection.select_incidents(read_warehouse_tables(spark, data_dir), chosen)


def geocoded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected incidents that have a latitude and longitude."""
    return selection.map_points(_read_selected_incidents(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 map points."""
    return selection.map_sample(read_warehouse_tables(spark, data_dir))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, borough and location type filter options in display order."""
    return panels.filter_options(
        panels.count_by_panel(analysis_view(spark, data_dir), panels.FILTER_PANELS)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record, borough and precinct counts and the year range of the unfiltered dataset."""
    return charts.dataset_summary(analysis_view(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs: incident count, borough count, precinct count, peak hour and peak month."""
    return panels.compute_kpis(
        panels.count_by_panel(
            _read_selected_incidents(spark, data_dir), panels.KPI_PANELS
        )
    ).drop(*_PEAK_COUNTS)


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, omitting years with no incidents."""
    return charts.count_by(_read_selected_incidents(spark, data_dir), "year")


def count_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by incident count and add each borough's share of the total."""
    return charts.with_share(
        charts.rank_by_count(_read_selected_incidents(spark, data_dir), "boro")
    )


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents for each of the twelve months, aggregated across years."""
    return charts.count_over_labels(
        _read_selected_incidents(spark, data_dir), "month_name", MONTH_NAMES
    )


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by the stored hour of day, omitting hours with no incidents."""
    return charts.count_by(_read_selected_incidents(spark, data_dir), "hour")


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents for each of the seven days of the week."""
    return charts.count_over_labels(
        _read_selected_incidents(spark, data_dir), "day_of_week", WEEKDAY_NAMES
    )


def share_indoor_outdoor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count, share and display label for each stored location type."""
    shares_df = charts.with_share(
        charts.count_by(_read_selected_incidents(spark, data_dir), "loc_of_occur_desc")
    )
    location_type = col("loc_of_occur_desc")
    return shares_df.select(
        location_type,
        charts.location_label(location_type).alias("label"),
        "incident_count",
        "share",
    )


def top_location_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight location classes by incident count."""
    return charts.top_values(
        _read_selected_incidents(spark, data_dir),
        "loc_classfctn_desc",
        charts.TOP_CLASSES,
    )


def top_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen precincts by incident count."""
    top_df = charts.top_values(
        _read_selected_incidents(spark, data_dir), "precinct", charts.TOP_PRECINCTS
    )
    label = charts.precinct_label(col("precinct")).alias("label")
    return top_df.select("precinct", label, "sort_order", "incident_count")


def dashboard_report(
    spark: SparkSession, data_dir: str, chosen: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Publish the full dashboard for one selection and return its metrics by panel and label."""
    return publish_dashboard(
        read_warehouse_tables(spark, data_dir),
        new_scratch_path(spark, "dashboard"),
        chosen,
    ).report


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a KPI cube over year, borough and location type. A null dimension means "All"."""
    return overwrite_table(
        panels.build_kpi_cube(_read_selected_incidents(spark, data_dir)),
        new_scratch_path(spark, "cube"),
    )


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five KPIs for every saved selection in a single pass over the incidents."""
    selections_df = read_table(spark, data_dir, "selections")
    counts_df = panels.count_by_selection(
        _read_selected_incidents(spark, data_dir), selections_df, panels.KPI_PANELS
    )
    return panels.compute_kpis(counts_df, selections_df.select("selection_id")).drop(
        *_PEAK_COUNTS
    )


def selection_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all chart counts for every saved selection in a single pass over the incidents."""
    selections_df = read_table(spark, data_dir, "selections")
    chart_counts_df = panels.charts(
        panels.count_by_selection(
            _read_selected_incidents(spark, data_dir), selections_df
        ),
        selections_df.select("selection_id"),
    )
    return chart_counts_df.select("selection_id", "chart", "label", "incident_count")
