"""Compute all dashboard panels in a single pass over the incidents.

``count_by_panel`` aggregates the incidents to one count per panel and value. KPIs, charts and filter
options are then derived from those counts, for one selection or for many at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from blotter.functions.columns import weighted_mode, complex_literal
from blotter.functions.dates import MONTH_NAMES, WEEKDAY_NAMES
from blotter.functions.text import recode
from blotter.operators.charts import (
    TOP_CLASSES,
    TOP_PRECINCTS,
    location_label,
    precinct_label,
    with_share,
)
from blotter.operators.selection import ALL, LOCATION_LABELS, STORED_LOCATION_TYPES

# The analysis view column that each panel groups by.
PANEL_COLUMNS = {
    "year": "year",
    "borough": "boro",
    "month": "month_name",
    "hour": "hour",
    "weekday": "day_of_week",
    "location_type": "loc_of_occur_desc",
    "class": "loc_classfctn_desc",
    "precinct": "precinct",
}
KPI_PANELS = ("borough", "precinct", "hour", "month")
FILTER_PANELS = ("year", "borough", "location_type")
FILTER_COLUMNS = tuple(PANEL_COLUMNS[panel] for panel in FILTER_PANELS)
NO_PEAK = "N/A"

_NUMERIC_PANELS = ("year", "hour", "precinct")
_FIXED_LABELS = {"month": MONTH_NAMES, "weekday": WEEKDAY_NAMES}
_TOP_N_BY_PANEL = {"class": TOP_CLASSES, "precinct": TOP_PRECINCTS}


def count_by_panel(
    view: DataFrame, panels: Iterable[str] = PANEL_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Count incidents grouped by the ``by`` columns, ``panel`` and ``value`` (cast to string, including nulls)."""
    panel_structs = [
        struct(
            lit(panel).alias("panel"),
            col(PANEL_COLUMNS[panel]).cast("string").alias("value"),
        )
        for panel in panels
    ]
    unpivoted = view.select(*by, inline(array(*panel_structs)))
    return unpivoted.groupBy(*by, "panel", "value").agg(
        F.count("*").alias("incident_count")
    )


def roll_up_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the counts per panel and value, keeping only the ``by`` grouping columns."""
    return counts.groupBy(*by, "panel", "value").agg(
        F.sum("incident_count").alias("incident_count")
    )


def count_by_selection(
    incidents: DataFrame, selections: DataFrame, panels: Iterable[str] = PANEL_COLUMNS
) -> DataFrame:
    """Compute panel counts per saved ``selection_id``, given the incidents matching the default selection.

    Incidents are pre-aggregated by year, borough and location type. Each count is then exploded to its own
    borough and type and to null (meaning All), so that selections can be matched with an equi-join.
    """
    expanded_counts = (
        count_by_panel(incidents, panels, by=FILTER_COLUMNS)
        .withColumn("boro", explode(array("boro", lit(None))))
        .withColumn("loc_of_occur_desc", explode(array("loc_of_occur_desc", lit(None))))
    )
    filters = selections.select(
        "selection_id",
        "year_from",
        "year_to",
        nullif("boro", lit(ALL)).alias("chosen_boro"),
        nullif(recode(col("location_label"), STORED_LOCATION_TYPES), lit(ALL)).alias(
            "chosen_type"
        ),
    )
    join_condition = (
        col("boro").eqNullSafe(col("chosen_boro"))
        & col("loc_of_occur_desc").eqNullSafe(col("chosen_type"))
        & col("year").between(
            coalesce("year_from", "year"), coalesce("year_to", "year")
        )
    )
    return roll_up_counts(
        expanded_counts.join(filters, join_condition), by=["selection_id"]
    )


def _panel_value(panel: str) -> Column:
    return when(col("panel") == panel, col("value"))


def _value_sort_keys() -> list[Column]:
    return [
        when(col("panel").isin(*_NUMERIC_PANELS), col("value")).cast("int"),
        col("value"),
    ]


def compute_kpis(counts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Compute the five KPIs, plus the peak hour and peak month counts, from the counts for ``KPI_PANELS``.

    Returns a single row, or one per row of ``groups``, which holds the grouping columns of ``counts``.
    """
    by = groups.columns if groups is not None else []
    if groups is not None:
        counts = counts.unionByName(groups, allowMissingColumns=True)
    count = col("incident_count")
    peak_hour = weighted_mode(_panel_value("hour").cast("int"), count)
    return counts.groupBy(*by).agg(
        coalesce(F.sum(when(col("panel") == "borough", count)), lit(0)).alias(
            "incident_count"
        ),
        F.count(_panel_value("borough")).alias("borough_count"),
        F.count(_panel_value("precinct")).alias("precinct_count"),
        when(peak_hour.isNull(), NO_PEAK)
        .otherwise(format_string("%02d:00", peak_hour))
        .alias("peak_hour"),
        coalesce(weighted_mode(_panel_value("month"), count), lit(NO_PEAK)).alias(
            "peak_month"
        ),
        F.max(when(_panel_value("hour").isNotNull(), count)).alias("peak_hour_count"),
        F.max(when(_panel_value("month").isNotNull(), count)).alias("peak_month_count"),
    )


def _add_fixed_labels(
    counts: DataFrame, groups: DataFrame | None, labels: dict[str, Sequence[str | None]]
) -> DataFrame:
    """Drop rows with a null ``value`` and append null-count rows for the labels that a panel always shows."""
    rows = [
        {"panel": panel, "value": label}
        for panel, panel_labels in labels.items()
        for label in panel_labels
    ]
    if groups is None:
        groups = counts.sparkSession.range(1, numPartitions=1).select()
    fixed_labels_df = groups.select(
        "*",
        inline(complex_literal(rows, "array<struct<panel: string, value: string>>")),
    )
    return counts.where(col("value").isNotNull()).unionByName(
        fixed_labels_df, allowMissingColumns=True
    )


def charts(counts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Build each chart's bars (label, display label, sort order, count and share) from the counts for all panels.

    Every month and weekday is included, with a null count if it has no incidents. Classes and
    precincts are limited to the top N by count. See ``compute_kpis`` for ``groups``.
    """
    by = groups.columns if groups is not None else []
    panel = col("panel")
    value = col("value")
    count = col("incident_count")
    chart_window = Window.partitionBy(*by, "panel")
    top_n = coalesce(
        *[when(panel == name, limit) for name, limit in _TOP_N_BY_PANEL.items()]
    )
    bars = (
        with_share(
            roll_up_counts(_add_fixed_labels(counts, groups, _FIXED_LABELS), by),
            *by,
            "panel",
        )
        .withColumn(
            "rank",
            row_number().over(chart_window.orderBy(count.desc(), *_value_sort_keys())),
        )
        .where(top_n.isNull() | (col("rank") <= top_n))
    )
    calendar_position = array_position(
        complex_literal(MONTH_NAMES + WEEKDAY_NAMES, "array<string>"), value
    )
    sort_key = (
        when(panel.isin(*_FIXED_LABELS), calendar_position)
        .when(panel.isin(*_TOP_N_BY_PANEL), count)
        .when(panel.isin("borough", "location_type"), -count)
    )
    label = when(panel == "precinct", precinct_label(value)).otherwise(value)
    return bars.select(
        *by,
        panel.alias("chart"),
        label.alias("label"),
        when(panel == "location_type", location_label(value))
        .otherwise(label)
        .alias("display_label"),
        row_number()
        .over(chart_window.orderBy(sort_key, *_value_sort_keys()))
        .alias("sort_order"),
        "incident_count",
        "share",
    )


def filter_options(counts: DataFrame) -> DataFrame:
    """Return the options for the three filters in display order, given panel counts of the unfiltered incidents."""
    panel, value = col("panel"), col("value")
    options = _add_fixed_labels(
        counts.where(panel.isin(*FILTER_PANELS)),
        None,
        {"borough": [None], "location_type": [None]},
    )
    label = (
        when(value.isNull(), ALL)
        .when(panel == "location_type", recode(value, LOCATION_LABELS))
        .otherwise(value)
    )
    return options.select(
        panel.alias("facet"),
        row_number()
        .over(Window.partitionBy("panel").orderBy(*_value_sort_keys()))
        .alias("sort_order"),
        value.alias("option_value"),
        label.alias("label"),
    )


def build_kpi_cube(incidents: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of year, borough and location type, with null meaning All.

    The cube is built from pre-aggregated panel counts, so each incident is counted twice rather than sixteen times.
    """
    counts = count_by_panel(incidents, ["precinct", "hour"], by=FILTER_COLUMNS)
    for column in FILTER_COLUMNS:
        counts = counts.withColumn(column, explode(array(column, lit(None))))
    count = col("incident_count")
    return (
        roll_up_counts(counts, FILTER_COLUMNS)
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum(when(col("panel") == "hour", count)).alias("incident_count"),
            F.count(_panel_value("precinct")).alias("precinct_count"),
            weighted_mode(_panel_value("hour").cast("int"), count).alias("peak_hour"),
        )
    )
