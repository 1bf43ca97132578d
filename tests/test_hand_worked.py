"""Catalog queries run on a small dataset and checked against hand-computed results."""

from __future__ import annotations

import datetime

import pytest

from blotter.plans.reconcile import ReconciliationError, reconcile_load
from blotter.queries.catalog import QUERIES
from tests.builders import (
    day,
    make_df_from_columns,
    make_page,
    make_responses,
    write_tables,
)
from tests.compare import collect_sorted_rows

LOCATION_COLUMNS = "location_id boro precinct loc_of_occur_desc loc_classfctn_desc latitude longitude".split()
LOCATIONS = [
    (1, "Queens", 100, "Inside", "Street", 0.0, 0.0),
    (2, "Brooklyn", 9, "Outside", None, 0.0, 0.0),
    (3, "Brooklyn", 100, "inside", "Dwelling", 0.0, -180.0),
    (4, None, 100, "Inside", None, None, None),
    (5, "Null", 7, None, None, None, None),
    (6, "Unused", 8, "Inside", None, None, None),
    (7, "Queens", 9, "Outside", None, 0.0, 180.0),
]

# Incidents a to f are selected: three in Queens and three in Brooklyn. 2020-01-01 was a Wednesday.
INCIDENT_COLUMNS = ("incident_key", "occur_date", "hour", "location_id")
INCIDENTS = [
    ("a", day("2020-01-01"), 23, 1),
    ("b", day("2020-01-07"), 0, 1),
    ("c", day("2020-01-08"), 24, 3),
    ("d", day("2020-12-31"), None, 2),
    ("e", day("2021-12-31"), 23, 2),
    ("f", day("2023-12-01"), 0, 7),
    ("no borough", day("2020-01-29"), 1, 4),
    ("no type", day("2019-06-01"), 1, 5),
    ("no location", day("2020-06-01"), 1, None),
    ("unknown location", day("2020-06-01"), 1, 99),
    ("no date", None, 1, 1),
]

SELECTION_COLUMNS = ("selection_id", "year_from", "year_to", "boro", "location_label")
SELECTIONS = [
    (1, None, None, "All", "All"),
    (2, 2021, 2021, "Brooklyn", "Outdoors"),
    (3, 2021, 2020, "All", "All"),
]

FEED_COLUMNS = (
    "feed_seq",
    "published_at",
    "incident_key",
    "occur_date",
    "boro",
    "loc_of_occur_desc",
)
FEED = [
    (2, datetime.datetime(2024, 1, 1, 6), "7", "2023-05-05", "QUEENS", "INSIDE"),
    (1, datetime.datetime(2024, 3, 31, 23), "7", "2023-05-05", "BROOKLYN", "INSIDE"),
    (
        3,
        datetime.datetime(2024, 1, 1, 6, 0, 1),
        "8",
        "2023-05-05",
        "ATLANTIS",
        "INSIDE",
    ),
    (4, datetime.datetime(2025, 4, 1), "7", "2023-05-05", None, "INSIDE"),
    (5, datetime.datetime(2025, 7, 1), "(null)", "2023-05-05", "QUEENS", "INSIDE"),
]


def records(columns, rows):
    return [dict(zip(columns, row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    tables = {
        "incidents": records(INCIDENT_COLUMNS, INCIDENTS),
        "locations": records(LOCATION_COLUMNS, LOCATIONS),
        "selections": records(SELECTION_COLUMNS, SELECTIONS),
        "incident_feed": records(FEED_COLUMNS, FEED + FEED[:1]),
    }
    tables_dir = write_tables(tmp_path_factory.mktemp("hand_worked"), tables)
    return lambda name: collect_sorted_rows(QUERIES[name](spark, tables_dir))


def test_dataset_summary_includes_unselected_incidents_and_excludes_unused_locations(
    query,
):
    assert query("dataset_summary") == [(11, 3, 3, 2019, 2023)]


def test_borough_ranking_breaks_ties_by_name(query):
    assert query("count_by_borough") == [("Brooklyn", 1, 3, 0.5), ("Queens", 2, 3, 0.5)]


def test_months_and_weekdays_without_incidents_have_null_counts(query):
    months = {order: (name, count) for name, order, count in query("count_by_month")}
    assert (months.pop(1), months.pop(12)) == (("Jan", 3), ("Dec", 3))
    assert [count for _, count in months.values()] == [None] * 10
    weekdays = sorted(query("count_by_weekday"), key=lambda row: row[1])
    assert [count for *_, count in weekdays] == [
        None,
        1,
        2,
        1,
        2,
        None,
        None,
    ] and weekdays[0][0] == "Monday"


def test_location_types_with_same_label_are_not_merged(query):
    expected = [
        ("Inside", "Indoors", 2, 2 / 6),
        ("Outside", "Outdoors", 3, 3 / 6),
        ("inside", "Indoors", 1, 1 / 6),
    ]
    assert query("share_indoor_outdoor") == expected


def test_weekday_hour_grid_is_complete_and_excludes_invalid_hours(query):
    grid = query("weekday_hour_grid")
    assert len(grid) == 2 * 168
    assert [cell for cell in grid if cell[3:] != (0, 0)] == [
        ("Brooklyn", "Friday", 23, 1, 1),
        ("Queens", "Friday", 0, 1, 1 / 3),
        ("Queens", "Tuesday", 0, 1, 1 / 3),
        ("Queens", "Wednesday", 23, 1, 1 / 3),
    ]


def test_borough_trend_fills_missing_years_and_avoids_division_by_zero(query):
    assert query("borough_year_trend") == [
        ("Brooklyn", 2020, 2, 0.5, None, None, 2),
        ("Brooklyn", 2021, 1, 1, 2, -0.5, 3),
        ("Brooklyn", 2022, 0, None, 1, -1, 3),
        ("Brooklyn", 2023, 0, 0, 0, None, 3),
        ("Queens", 2020, 2, 0.5, None, None, 2),
        ("Queens", 2021, 0, 0, 2, -1, 2),
        ("Queens", 2022, 0, None, 0, None, 2),
        ("Queens", 2023, 1, 1, 0, None, 3),
    ]


def test_rolling_windows_include_6_and_27_preceding_days(query):
    assert [row[1:] for row in query("precinct_rolling_counts") if row[0] == 100] == [
        (day("2020-01-01"), 1, 1, 1, 0),
        (day("2020-01-07"), 1, 2, 2, 0),
        (day("2020-01-08"), 1, 2, 3, 0),
        (day("2020-01-29"), 1, 1, 3, 1),
    ]


def test_previous_rank_requires_consecutive_years(query):
    assert query("precinct_year_ranks") == [
        (2020, 9, 1, 2, None, None),
        (2020, 100, 3, 1, None, "Street"),
        (2021, 9, 1, 1, 2, None),
        (2023, 9, 1, 1, None, None),
    ]


def test_cube_covers_observed_combinations_and_breaks_peak_ties_by_earliest_hour(query):
    cube = {row[:3]: row[3:] for row in query("dashboard_cube")}
    assert len(cube) == 1 + 3 + 2 + 3 + 4 + 5 + 4 + 5
    assert cube[None, None, None] == (6, 2, 0)
    assert cube[None, "Brooklyn", None] == (3, 2, 23)
    assert cube[2020, "Brooklyn", "Outside"] == (1, 1, None)


def test_saved_selections_use_inclusive_year_bounds_and_allow_empty_results(query):
    expected = [
        (1, 6, 2, 2, "00:00", "Dec"),
        (2, 1, 1, 1, "23:00", "Dec"),
        (3, 0, 0, 0, "N/A", "N/A"),
    ]
    assert query("selection_kpis") == expected
    chart_rows = query("selection_charts")
    assert {
        chart: label
        for selection_id, chart, label, count in chart_rows
        if selection_id == 2 and count == 1
    } == {
        "year": "2021",
        "borough": "Brooklyn",
        "hour": "23",
        "location_type": "Outside",
        "month": "Dec",
        "weekday": "Friday",
        "precinct": "Precinct 9",
    }
    assert [count for selection_id, *_, count in chart_rows if selection_id == 3] == [
        None
    ] * 19


def test_tile_counts_assign_boundary_points_southeast_and_exclude_east_map_edge(query):
    tiles = query("map_tile_counts")
    west_edge = (10, 0, 512, 1, "Brooklyn", day("2020-01-08"))
    assert tiles[:2] == [west_edge, (10, 512, 512, 4, "Brooklyn", day("2021-12-31"))]
    assert len(tiles) == 12 and tiles[-1][:4] == (15, 16384, 16384, 4)


def test_selection_audit_reports_first_exclusion_reason(query):
    assert query("audit_selection_losses") == [
        (None, "no_date", 1, 1),
        (2019, "no_location_type", 1, 1),
        (2020, "no_borough", 1, 1 / 7),
        (2020, "no_location", 2, 2 / 7),
        (2020, "selected", 4, 4 / 7),
        (2021, "selected", 1, 1),
        (2023, "selected", 1, 1),
    ]


def test_precinct_audit_breaks_ties_by_borough_name(query):
    expected = [(1, 100, "Queens"), (4, 100, None), (7, 9, "Queens")]
    assert query("audit_precinct_boroughs") == [
        (*row, "Brooklyn", 0.5) for row in expected
    ]


def test_calendar_drift_audit_detects_case_mismatches_nulls_and_invalid_times(
    spark, tmp_path
):
    valid = {
        "occur_date": day("2024-02-29"),
        "year": 2024,
        "month": 2,
        "month_name": "Feb",
        "day_of_week": "Thursday",
    }
    incidents = [
        valid | {"incident_key": "right", "occur_time": "00:00", "hour": 0},
        valid
        | {
            "incident_key": "stale",
            "month": None,
            "month_name": "FEB",
            "occur_time": "24:00",
            "hour": 24,
        },
        {"incident_key": "undated", "year": 2024},
    ]
    assert collect_sorted_rows(
        QUERIES["audit_calendar_drift"](
            spark, write_tables(tmp_path, {"incidents": incidents})
        )
    ) == [
        ("stale", "hour", "24", None),
        ("stale", "month", None, "2"),
        ("stale", "month_name", "FEB", "Feb"),
        ("undated", "year", "2024", None),
    ]


def test_reconciliation_classifies_every_record_and_raises_on_key_mismatch(
    spark, tmp_path
):
    def make_records(*keys):
        return [{"incident_key": key} for key in keys]

    pages = [
        make_page(0, make_records("a", "")),
        make_page(0, make_records("b")),
        make_page(1, make_records(" A")),
        make_page(2, make_records("c")),
    ]
    responses_df = make_responses(
        spark,
        [
            *pages,
            make_page(1, make_records("a"), fetch_id=2),
            make_page(0, None, fetch_id=2, http_status=500),
        ],
    )
    result = reconcile_load(
        responses_df, make_df_from_columns(spark, incident_key=["A"]), str(tmp_path)
    )
    assert collect_sorted_rows(
        result.records, "response_id", "record_no", "fate", "kept_response_id"
    ) == [
        (0, 0, "loaded", 0),
        (0, 1, "keyless", None),
        (1, 0, "repeated_page", None),
        (2, 0, "duplicate", 0),
        (3, 0, "unread_page", None),
        (4, 0, "failed_fetch", 0),
    ]
    assert (
        collect_sorted_rows(result.never_loaded),
        result.bad_responses,
        len(result.fates),
    ) == ([("B",), ("C",)], 1, 6)
    with pytest.raises(ReconciliationError, match="2 keys"):
        reconcile_load(
            responses_df, make_df_from_columns(spark, incident_key=["B"]), str(tmp_path)
        )
