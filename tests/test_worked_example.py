"""End-to-end tests from raw text to dashboard, using nine synthetic records and hand-computed expected results."""

from __future__ import annotations

import pytest

from blotter.operators.audits import list_boroughs_by_first_seen
from blotter.operators.cleaning import clean_incidents
from blotter.operators.selection import Selection
from blotter.plans.dashboard import publish_dashboard
from blotter.plans.load import LoadReport, load_records
from blotter.schema import INCIDENTS, SOURCE_FIELDS
from blotter.sources.warehouse import Warehouse
from tests.builders import day, make_raw_records, make_warehouse_tables
from tests.compare import collect_sorted_rows

# One record per line, with values in SOURCE_FIELDS order. A dash represents null.
RECORDS = """\
101|07/04/2021|23:15:59|BRONX|OUTSIDE|40|0|STREET|(null)|1006000|234000|40.81|-73.92
102|08/02/2021|1:05:00| brooklyn |INSIDE|75.0|2|HOUSING|MULTI DWELL - APT|1017000.75|183000.25|40.67|-73.88
 101|01/01/2020|05:00:00|QUEENS|INSIDE|103|0|OTHER|NONE|1040000|194000|40.71|-73.79
103|07/09/2022|23:40:00|THE BRONX|OUTSIDE|40|0|STREET|GROCERY/BODEGA|1,006,000|234000|40.81|-
104|08/13/2022|01:59:00|BROOKLYN|outside|abc|0|U|n/a|998000|176000|40.65|-73.95
105|02/29/2020|12:30|QUEENS|-|103|-|-|nan|1040000|194000|40.71|-73.79
106|not a date|10:00:00|MANHATTAN|INSIDE|25|0|DWELLING|NULL|1001000|231000|40.79|-73.94
107|12/31/2021|24:00:00|UNKNOWN|OUTSIDE|120|0|VEHICLE||-|-|x|-74.08
108|03/15/2023|14:00:00|HARBOR|INSIDE|114|1|TRANSIT|o'neil bar|998000|216000|40.76|-73.95
"""


@pytest.fixture(scope="module")
def records(spark):
    parsed_rows = [
        zip(SOURCE_FIELDS, line.split("|"), strict=True)
        for line in RECORDS.splitlines()
    ]
    return make_raw_records(
        spark,
        [{name: value for name, value in row if value != "-"} for row in parsed_rows],
    )


@pytest.fixture(scope="module")
def loaded(spark, records, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return load_records(records, warehouse), warehouse.tables()


@pytest.fixture(scope="module")
def dashboard(loaded, tmp_path_factory):
    return publish_dashboard(loaded[1], str(tmp_path_factory.mktemp("dashboard")))


def get_chart_bars(dashboard, chart, *columns):
    chart_df = dashboard.charts.where(f"chart = '{chart}'")
    return [
        row[1:]
        for row in collect_sorted_rows(
            chart_df, "sort_order", "display_label", "incident_count", *columns
        )
    ]


def get_panel_amounts(dashboard, panel):
    return dict(
        collect_sorted_rows(
            dashboard.report.where(f"panel = '{panel}'"), "label", "amount"
        )
    )


def test_load_report_has_expected_totals(loaded):
    assert loaded[0] == LoadReport(
        "loaded", 8, 8, borough_count=5, precinct_count=6, raw_rows=9, clean_rows=8
    )


def test_location_ids_are_assigned_by_incident_date_with_nulls_last(loaded):
    assert collect_sorted_rows(loaded[1].incidents, *INCIDENTS.names) == [
        ("101", day("2021-07-04"), "23:15", 2, 2021, 7, "Jul", "Sunday", 23),
        ("102", day("2021-08-02"), "01:05", 3, 2021, 8, "Aug", "Monday", 1),
        ("103", day("2022-07-09"), "23:40", 5, 2022, 7, "Jul", "Saturday", 23),
        ("104", day("2022-08-13"), "01:59", 6, 2022, 8, "Aug", "Saturday", 1),
        ("105", day("2020-02-29"), None, 1, 2020, 2, "Feb", "Saturday", None),
        ("106", None, "10:00", 8, None, None, None, None, 10),
        ("107", day("2021-12-31"), None, 4, 2021, 12, "Dec", "Friday", None),
        ("108", day("2023-03-15"), "14:00", 7, 2023, 3, "Mar", "Wednesday", 14),
    ]


def test_each_incident_has_location_row_with_typed_columns(loaded):
    assert collect_sorted_rows(loaded[1].locations) == [
        (1, "Queens", 103, None, None, None, "Nan", 1040000, 194000, 40.71, -73.79),
        (
            2,
            "The Bronx",
            40,
            0,
            "Outside",
            "Street",
            None,
            1006000,
            234000,
            40.81,
            -73.92,
        ),
        (
            3,
            "Brooklyn",
            75,
            2,
            "Inside",
            "Housing",
            "Multi Dwell - Apt",
            1017001,
            183000,
            40.67,
            -73.88,
        ),
        (4, None, 120, 0, "Outside", "Vehicle", None, None, None, None, -74.08),
        (
            5,
            "The Bronx",
            40,
            0,
            "Outside",
            "Street",
            "Grocery/Bodega",
            None,
            234000,
            40.81,
            None,
        ),
        (6, "Brooklyn", None, 0, "Outside", None, None, 998000, 176000, 40.65, -73.95),
        (
            7,
            "Harbor",
            114,
            1,
            "Inside",
            "Transit",
            "O'Neil Bar",
            998000,
            216000,
            40.76,
            -73.95,
        ),
        (
            8,
            "Manhattan",
            25,
            0,
            "Inside",
            "Dwelling",
            "Null",
            1001000,
            231000,
            40.79,
            -73.94,
        ),
    ]


def test_boroughs_are_listed_in_first_seen_order(records):
    boroughs = collect_sorted_rows(
        list_boroughs_by_first_seen(clean_incidents(records)), "sort_order", "boro"
    )
    assert boroughs == list(
        enumerate(["Queens", "The Bronx", "Brooklyn", "Harbor", "Manhattan"], 1)
    )


def test_default_selection_excludes_incidents_with_null_filter_columns(dashboard):
    assert not dashboard.is_loaded
    assert get_panel_amounts(dashboard, "dataset") == {
        "incidents": 8,
        "boroughs": 5,
        "precincts": 6,
    }
    assert get_panel_amounts(dashboard, "kpi") == {
        "incidents": 5,
        "boroughs": 3,
        "precincts": 3,
        "map_points": 4,
    }
    assert collect_sorted_rows(dashboard.map_sample, "incident_key") == [
        ("101",),
        ("102",),
        ("104",),
        ("108",),
    ]


def test_peak_ties_resolve_to_earliest_hour_and_alphabetically_first_month(dashboard):
    assert get_panel_amounts(dashboard, "peak_hour") == {"01:00": 2}
    assert get_panel_amounts(dashboard, "peak_month") == {"Aug": 2}


def test_chart_rows_are_sorted_in_display_order(dashboard):
    assert get_chart_bars(dashboard, "year") == [("2021", 2), ("2022", 2), ("2023", 1)]
    assert get_chart_bars(dashboard, "hour") == [("1", 2), ("14", 1), ("23", 2)]
    assert get_chart_bars(dashboard, "borough", "share") == [
        ("Brooklyn", 2, 0.4),
        ("The Bronx", 2, 0.4),
        ("Harbor", 1, 0.2),
    ]
    assert get_chart_bars(dashboard, "location_type", "share") == [
        ("Outdoors", 3, 0.6),
        ("Indoors", 2, 0.4),
    ]
    assert get_chart_bars(dashboard, "class") == [
        ("Housing", 1),
        ("Transit", 1),
        ("Street", 2),
    ]
    assert get_chart_bars(dashboard, "precinct") == [
        ("Precinct 75", 1),
        ("Precinct 114", 1),
        ("Precinct 40", 2),
    ]


def test_charts_include_empty_months_and_weekdays_with_null_counts(dashboard):
    expected_month_counts = [
        None,
        None,
        1,
        None,
        None,
        None,
        2,
        2,
        None,
        None,
        None,
        None,
    ]
    assert [
        count for _, count in get_chart_bars(dashboard, "month")
    ] == expected_month_counts
    assert [count for _, count in get_chart_bars(dashboard, "weekday")] == [
        1,
        None,
        1,
        None,
        None,
        2,
        1,
    ]


def test_filter_options_cover_the_unfiltered_data(dashboard):
    options = {}
    for facet, _, label in collect_sorted_rows(
        dashboard.filter_options, "facet", "sort_order", "label"
    ):
        options.setdefault(facet, []).append(label)
    assert options == {
        "year": ["2020", "2021", "2022", "2023"],
        "borough": ["All", "Brooklyn", "Harbor", "Manhattan", "Queens", "The Bronx"],
        "location_type": ["All", "Indoors", "Outdoors"],
    }


def test_new_selection_counts_use_only_precomputed_summary(spark, dashboard, tmp_path):
    filtered_dashboard = publish_dashboard(
        make_warehouse_tables(spark, []),
        str(tmp_path),
        Selection(2022, 2023, "Brooklyn"),
        dashboard.summary,
    )
    assert get_panel_amounts(filtered_dashboard, "dataset")["incidents"] == 8
    assert get_panel_amounts(filtered_dashboard, "kpi") == {
        "incidents": 1,
        "boroughs": 1,
        "precincts": 0,
        "map_points": 1,
    }
    assert get_chart_bars(filtered_dashboard, "year") == [("2022", 1)]


def test_selection_without_matches_has_zero_totals_and_no_peaks(loaded, tmp_path):
    empty_dashboard = publish_dashboard(
        loaded[1], str(tmp_path), Selection(borough="Harbor", location_label="Outdoors")
    )
    assert get_panel_amounts(empty_dashboard, "dataset")["incidents"] == 8
    assert get_panel_amounts(empty_dashboard, "kpi") == {
        "incidents": 0,
        "boroughs": 0,
        "precincts": 0,
        "map_points": 0,
    }
    assert (
        get_panel_amounts(empty_dashboard, "peak_hour")
        == get_panel_amounts(empty_dashboard, "peak_month")
        == {"N/A": None}
    )
    assert (
        collect_sorted_rows(empty_dashboard.charts, "incident_count") == [(None,)] * 19
    )
