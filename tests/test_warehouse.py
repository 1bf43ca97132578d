"""Tests for full loads, appends and merges into the Parquet warehouse."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from blotter.operators.keys import KeyViolation, count_key_violations
from blotter.operators.modeling import join_tables
from blotter.plans.increments import append_new_records, upsert_latest_records
from blotter.plans.load import load_records, run_etl
from blotter.plans.places import write_places
from blotter.schema import PLACE_COLUMNS, Tables
from blotter.sources.tables import read_warehouse_tables
from blotter.sources.versions import Version
from blotter.sources.warehouse import Warehouse
from tests.builders import (
    make_feed,
    make_df_from_columns,
    make_page,
    make_valid_records,
    make_raw_records,
    make_responses,
    make_warehouse_tables,
)
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_boroughs_by_incident(warehouse):
    return dict(
        collect_sorted_rows(join_tables(warehouse.tables()), "incident_key", "boro")
    )


def unreachable_source():
    raise ConnectionError("the source is down")


@pytest.mark.parametrize(
    ("count", "is_loaded"), [(0, False), (100, False), (101, True)]
)
def test_is_loaded_requires_more_than_100_incidents(spark, warehouse, count, is_loaded):
    assert not warehouse.is_loaded()
    assert (
        warehouse.adopt(make_warehouse_tables(spark, [{}] * count)).is_loaded()
        == is_loaded
    )


def test_skipped_load_does_not_read_source_or_write_files(spark, warehouse, tmp_path):
    warehouse.adopt(make_warehouse_tables(spark, [{"boro": "Queens"}] * 101))
    paths_before = sorted(tmp_path.rglob("*"))
    report = run_etl(unreachable_source, warehouse, str(tmp_path / "snapshots"))
    assert (report.outcome, report.incident_count, report.borough_count) == (
        "skipped",
        101,
        1,
    )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_failed_or_empty_source_leaves_tables_unchanged(spark, warehouse, tmp_path):
    warehouse.adopt(make_warehouse_tables(spark, [{"boro": "Queens"}]))
    with pytest.raises(ConnectionError):
        run_etl(unreachable_source, warehouse, str(tmp_path / "snapshots"))
    report = run_etl(
        lambda: make_responses(spark, [make_page(0, None)]),
        warehouse,
        str(tmp_path / "snapshots"),
    )
    assert (report.outcome, report.failed_fetches) == ("no_records", 1)
    assert get_boroughs_by_incident(warehouse) == {"1": "Queens"}


def test_logged_report_counts_failed_fetches(spark, warehouse, tmp_path, caplog):
    responses_df = make_responses(
        spark, [make_page(0, make_valid_records(1)), make_page(0, None, fetch_id=2)]
    )
    with caplog.at_level("INFO", "blotter"):
        report = run_etl(lambda: responses_df, warehouse, str(tmp_path / "snapshots"))
    assert (report.outcome, report.incident_count, report.failed_fetches) == (
        "loaded",
        1,
        1,
    )
    assert str(report) in caplog.messages


def test_full_load_publishes_both_tables_atomically(spark, warehouse):
    visible_after_write = {}
    instrumented_warehouse = Warehouse(
        spark,
        warehouse.root,
        on_written=lambda table: visible_after_write.update(
            {table: get_boroughs_by_incident(warehouse)}
        ),
    )
    warehouse.adopt(make_warehouse_tables(spark, [{"boro": "Old"}]))
    load_records(
        make_raw_records(spark, [*make_valid_records(1), {"boro": "keyless"}]),
        instrumented_warehouse,
    )
    assert list(visible_after_write.items()) == [
        ("locations", {"1": "Old"}),
        ("incidents", {"1": "Old"}),
    ]
    assert get_boroughs_by_incident(warehouse) == {"0": "Queens"}
    assert collect_sorted_rows(warehouse.quarantined(), "boro") == [("Keyless",)]


def test_missing_optional_columns_are_stored_as_null(spark, warehouse):
    load_records(
        make_df_from_columns(
            spark, seq=[5], incident_key=["1"], occur_date=["x"], occur_time=["x"]
        ),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.tables().locations) == [(1, *[None] * 10)]


def test_counts_each_type_of_key_violation(spark):
    incidents_df = make_df_from_columns(
        spark, incident_key=["a", "a", None, "b", "c"], location_id=[1, 1, 2, 9, None]
    )
    violations_df = count_key_violations(
        Tables(
            incidents_df, make_df_from_columns(spark, location_id=[1, 2, 2, 3, None])
        )
    )
    assert dict(collect_sorted_rows(violations_df)) == {
        "incident_key_null": 1,
        "incident_key_repeated": 1,
        "location_id_null": 1,
        "location_id_repeated": 1,
        "location_missing": 1,
        "incident_unlocated": 1,
        "location_unused": 2,
        "location_shared": 1,
    }


@pytest.mark.parametrize(
    ("change", "rows", "rule"),
    [
        (
            Warehouse.replace,
            [{"incident_key": "a"}, {"incident_key": "a"}],
            "incident_key_repeated",
        ),
        (
            Warehouse.append,
            [{"incident_key": "1", "location_id": 2}],
            "incident_key_repeated",
        ),
        (
            Warehouse.append,
            [{"incident_key": None, "location_id": 2}],
            "incident_key_null",
        ),
        (
            Warehouse.merge,
            [{"incident_key": "2", "location_id": 1}],
            "location_id_repeated",
        ),
    ],
)
def test_write_with_key_violation_is_not_committed(
    spark, warehouse, change, rows, rule
):
    warehouse.adopt(make_warehouse_tables(spark, [{"boro": "Queens"}]))
    incidents_df, locations_df = make_warehouse_tables(spark, rows)
    with pytest.raises(KeyViolation, match=rule):
        change(
            warehouse,
            Tables(incidents_df.withColumn("feed_seq", lit(1)), locations_df),
            set_aside=make_feed(spark, []),
        )
    assert get_boroughs_by_incident(warehouse) == {"1": "Queens"}


def test_append_continues_id_sequence_and_is_idempotent(spark, warehouse):
    warehouse.adopt(
        make_warehouse_tables(spark, [{"boro": "Stored", "location_id": 40}])
    )
    feed_df = make_feed(
        spark,
        [
            *make_valid_records(3),
            *make_valid_records(1, boro="later"),
            {"incident_key": "n/a"},
        ],
    )
    appended_tables = append_new_records(feed_df.union(feed_df), warehouse)
    assert collect_sorted_rows(
        appended_tables.incidents, "incident_key", "location_id"
    ) == [("0", 41), ("2", 42)]
    assert collect_sorted_rows(warehouse.quarantined(), "incident_key") == [("n/a",)]
    assert all(table.isEmpty() for table in append_new_records(feed_df, warehouse))
    assert get_boroughs_by_incident(warehouse) == {
        "0": "Queens",
        "1": "Stored",
        "2": "Queens",
    }


def test_upsert_ignores_stale_updates_after_compaction(spark, warehouse):
    incidents_df, locations_df = make_warehouse_tables(
        spark, [{"boro": "Shared"}, {"location_id": 1}]
    )
    warehouse.adopt(Tables(incidents_df, locations_df.where("boro IS NOT NULL")))
    upsert_latest_records(
        make_feed(spark, [{"feed_seq": 9, "incident_key": "1", "boro": None}]),
        warehouse,
    )
    obsolete_dirs = warehouse.compact()
    upsert_latest_records(
        make_feed(spark, [{"incident_key": key, "boro": "older"} for key in "13"]),
        warehouse,
    )
    assert get_boroughs_by_incident(warehouse) == {
        "1": None,
        "2": "Shared",
        "3": "Older",
    }
    active_paths = "".join(
        file for table in warehouse.tables() for file in table.inputFiles()
    )
    assert len(obsolete_dirs) == 4 and not any(
        directory.rpartition("/")[2] in active_paths for directory in obsolete_dirs
    )


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    base_version = Version.latest(spark, str(tmp_path))
    first, second = (
        base_version.append("numbers", make_df_from_columns(spark, n=[n]))
        for n in (1, 2)
    )
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert collect_sorted_rows(
        Version.latest(spark, str(tmp_path)).read("numbers")
    ) == [(1,)]


def test_incidents_remapped_to_places_preserve_location_values(
    spark, awkward_dir, tmp_path
):
    tables = read_warehouse_tables(spark, awkward_dir)
    columns = ["incident_key", *PLACE_COLUMNS]
    places_df, incidents_df = write_places(tables, str(tmp_path))
    joined_df = incidents_df.join(places_df, "place_id", "left")
    assert places_df.count() < tables.locations.count()
    assert_same_rows(
        joined_df.select(columns).toArrow(),
        join_tables(tables).select(columns).toArrow(),
    )


def test_nulls_nans_and_signed_zeros_each_deduplicate_to_one_place(spark, tmp_path):
    latitudes = [None, None, math.nan, -math.nan, 0.0, -0.0]
    _, incidents_df = write_places(
        make_warehouse_tables(
            spark, [{"latitude": latitude} for latitude in latitudes]
        ),
        str(tmp_path),
    )
    assert [
        place_id
        for _, place_id in collect_sorted_rows(incidents_df, "incident_key", "place_id")
    ] == [1, 1, 3, 3, 5, 5]
