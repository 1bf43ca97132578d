"""Test how corrections affect quarterly change detection, restated counts and the version history."""

from __future__ import annotations

from datetime import datetime

import pytest

from blotter.operators import changes
from blotter.queries.loading_sql import INCIDENT_HISTORY
from blotter.sources.tables import read_warehouse_tables, read_table
from tests.builders import day, make_feed, make_warehouse_tables
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

MARCH, MAY, JUNE, AUGUST = (datetime(2024, month, 1) for month in (3, 5, 6, 8))


@pytest.fixture(scope="module")
def story(spark):
    """Return warehouse tables and a feed that republishes incident 1, updates then reverts its year and borough, and adds incident 2."""
    base_record = {
        "incident_key": "1",
        "occur_date": "2020-01-01",
        "boro": "QUEENS",
        "loc_of_occur_desc": "INSIDE",
    }
    feed_records = [
        base_record | {"published_at": MARCH},
        base_record | {"published_at": JUNE, "occur_date": "2021-01-01"},
        base_record
        | {"published_at": MAY, "occur_date": "2021-01-01", "boro": "BRONX"},
        base_record | {"published_at": AUGUST},
        base_record | {"published_at": AUGUST, "incident_key": "2"},
    ]
    tables = make_warehouse_tables(
        spark,
        [
            {
                "occur_date": day("2020-01-01"),
                "boro": "Queens",
                "loc_of_occur_desc": "Inside",
            }
        ],
    )
    return tables, make_feed(spark, feed_records)


def test_changes_are_classified_against_previous_release(story):
    assert collect_sorted_rows(changes.classify_quarterly_changes(*story)) == [
        (day("2024-01-01"), "1", 0, "unchanged", ""),
        (day("2024-04-01"), "1", 2, "changed", "occur_date,boro"),
        (day("2024-07-01"), "1", 3, "changed", "occur_date,boro"),
        (day("2024-07-01"), "2", 4, "new", ""),
    ]


def test_date_correction_restates_yearly_counts(story):
    assert collect_sorted_rows(changes.compute_yearly_restatements(*story)) == [
        (2020, None, 1, 0, 1),
        (2020, day("2024-04-01"), 0, 1, 0),
        (2020, day("2024-07-01"), 2, 0, 2),
        (2021, day("2024-04-01"), 1, 0, 1),
        (2021, day("2024-07-01"), 0, 1, 0),
    ]


def test_versions_follow_feed_sequence_despite_out_of_order_timestamps(story):
    history = changes.build_incident_history(*story)
    assert collect_sorted_rows(
        history, "incident_key", "version_no", "valid_from", "valid_to", "boro"
    ) == [
        ("1", 1, None, JUNE, "Queens"),
        ("1", 2, JUNE, MAY, "Queens"),
        ("1", 3, MAY, AUGUST, "The Bronx"),
        ("1", 4, AUGUST, None, "Queens"),
        ("2", 1, AUGUST, None, "Queens"),
    ]


def test_splitting_skewed_keys_does_not_change_history(spark, awkward_dir):
    tables = read_warehouse_tables(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "incident_feed")
    history = changes.build_incident_history(tables, feed_df, busy_above=2)
    assert_same_rows(history.toArrow(), run_sql(INCIDENT_HISTORY, awkward_dir))


def test_version_can_span_multiple_slices_of_skewed_key(spark):
    boroughs = "A" * 30 + "BAB" + "B" * 40 + "A" * 25
    feed_records = [
        {
            "incident_key": "1",
            "boro": boro,
            "published_at": datetime(2000 + year_offset, 1, 1),
        }
        for year_offset, boro in enumerate(boroughs)
    ]
    history = changes.build_incident_history(
        make_warehouse_tables(spark, [{"boro": "A"}]),
        make_feed(spark, feed_records),
        busy_above=4,
    )
    versions = collect_sorted_rows(
        history.selectExpr("version_no", "boro", "year(valid_from)", "year(valid_to)")
    )
    assert versions == [
        (1, "A", None, 2030),
        (2, "B", 2030, 2031),
        (3, "A", 2031, 2032),
        (4, "B", 2032, 2073),
        (5, "A", 2073, None),
    ]
