"""Test table-level cleaning: deduplication, required columns and job output."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from blotter.operators.cleaning import clean_incidents, parse_coordinates, split_by_key
from blotter.operators.quality import find_duplicate_conflicts
from blotter.plans.transform import quarantine_records, write_clean_table
from blotter.schema import CALENDAR_FIELDS
from tests.builders import (
    day,
    make_df_from_columns,
    make_valid_records,
    make_raw_records,
)
from tests.compare import collect_sorted_rows


def test_deduplication_keeps_first_record_even_if_duplicate_is_more_complete(spark):
    records = [
        {
            "seq": 9,
            "incident_key": "tmp-1",
            "occur_date": "2001-01-01",
            "boro": "QUEENS",
        },
        {"seq": 4, "incident_key": " TMP-1\t", "occur_date": "2020-01-01"},
        {"seq": 7, "incident_key": "unknown"},
        {"seq": 8, "incident_key": None},
    ]
    clean_df = clean_incidents(make_raw_records(spark, records), copies="copies")
    assert collect_sorted_rows(
        clean_df, "seq", "incident_key", "occur_date", "boro", "copies"
    ) == [
        (4, "Tmp-1", day("2020-01-01"), None, 2),
        (7, None, None, None, 2),
    ]


def test_missing_optional_columns_are_skipped_and_extra_columns_cleaned_as_text(spark):
    columns = {
        "seq": [1],
        "INCIDENT_KEY": ["1"],
        "Occur_Date": ["1/2/2020"],
        "OCCUR_TIME": ["3:04:05"],
    }
    clean_df = clean_incidents(
        make_df_from_columns(
            spark, **columns, **{"a.`note`": [" seen BY/unit "], "_row": ["u"]}
        )
    )
    assert clean_df.columns == [
        "seq",
        "incident_key",
        "occur_date",
        "occur_time",
        "a.`note`",
        "_row",
        *CALENDAR_FIELDS,
    ]
    assert collect_sorted_rows(clean_df) == [
        (
            1,
            "1",
            day("2020-01-02"),
            "03:04",
            "Seen By/Unit",
            None,
            2020,
            1,
            "Jan",
            "Thursday",
            3,
        )
    ]


def test_already_typed_columns_are_cleaned(spark):
    typed_columns = {
        "incident_key": [12],
        "occur_date": [day("2020-01-02")],
        "precinct": [75.0],
        "latitude": [math.nan],
    }
    clean_df = clean_incidents(
        make_df_from_columns(spark, seq=[1], occur_time=["3:04:05"], **typed_columns)
    )
    assert collect_sorted_rows(clean_df, *typed_columns) == [
        ("12", day("2020-01-02"), 75, None)
    ]


def test_key_date_and_time_are_required(spark):
    with pytest.raises(ValueError, match="occur_date, occur_time"):
        clean_incidents(make_df_from_columns(spark, seq=[1], incident_key=["1"]))


def test_fractional_precinct_fails_only_in_strict_mode(spark):
    raw_df = make_raw_records(spark, make_valid_records(1, precinct="75.5"))
    assert collect_sorted_rows(clean_incidents(raw_df), "precinct") == [(None,)]
    with pytest.raises(SparkRuntimeException, match="fractional precinct: 75.5"):
        clean_incidents(raw_df, strict=True).collect()


def test_strict_mode_ignores_fractional_precinct_in_dropped_duplicate(spark):
    raw_df = make_raw_records(
        spark, [*make_valid_records(1), *make_valid_records(1, precinct="75.5")]
    )
    assert collect_sorted_rows(clean_incidents(raw_df, strict=True), "precinct") == [
        (103,)
    ]


def test_parse_coordinates_nulls_only_non_finite_doubles(spark):
    parsed_df = parse_coordinates(
        make_df_from_columns(
            spark, latitude=[40.7, 1e-300, None, math.nan, math.inf, -math.inf]
        )
    )
    assert collect_sorted_rows(parsed_df) == [*[(None,)] * 4, (1e-300,), (40.7,)]


def test_edge_case_records_are_deduplicated_on_write(spark, tmp_path):
    # The invalid values are synthetic.
    edge_case_records = [
        {
            "incident_key": "1",
            "occur_date": "2/30/2020",
            "precinct": "12D",
            "latitude": "1e999",
        },
        {
            "incident_key": "1",
            "occur_date": "2020-01-01",
            "precinct": "5",
            "latitude": "40.7",
        },
        {
            "incident_key": "2",
            "occur_date": "1582-10-10",
            "precinct": " 7.0 ",
            "latitude": ".1",
        },
        {},
        {"incident_key": "", "occur_date": "2020-01-01"},
    ]
    raw_df = make_raw_records(spark, edge_case_records)
    result = write_clean_table(raw_df.union(raw_df), str(tmp_path))
    assert (result.raw_rows, result.clean_rows) == (10, 3)
    assert collect_sorted_rows(
        result.clean, "seq", "incident_key", "occur_date", "precinct", "latitude"
    ) == [
        (0, "1", None, None, None),
        (2, "2", day("1582-10-10"), 7, 0.1),
        (3, None, None, None, None),
    ]


def test_write_clean_table_sorts_by_date_and_reports_metrics(spark, tmp_path):
    records = [
        {"incident_key": "undated"},
        *make_valid_records(30),
        *make_valid_records(5),
    ]
    result = write_clean_table(
        make_raw_records(spark, records).repartition(5), str(tmp_path)
    )
    dates = pq.read_table(sorted(map(str, tmp_path.glob("part-*"))))[
        "occur_date"
    ].to_pylist()
    assert dates == [*sorted(dates[:-1]), None]
    assert (result.raw_rows, result.clean_rows, result.duplicates_removed) == (
        36,
        31,
        5,
    )
    assert (result.first_date, result.last_date) == (
        day("2020-06-15"),
        day("2022-06-15"),
    )


def test_records_with_missing_keys_are_split_off_unchanged(spark):
    keyed_df, missing_key_df = split_by_key(
        make_df_from_columns(spark, incident_key=[" tmp-1", " u ", None])
    )
    assert collect_sorted_rows(keyed_df) == [("Tmp-1",)]
    assert collect_sorted_rows(missing_key_df) == [(None,), (" u ",)]


def test_each_record_is_accepted_or_quarantined_once_and_unchanged(spark, tmp_path):
    valid_record = make_valid_records(1, latitude="n/a")[0]
    raw_df = make_raw_records(
        spark,
        [
            valid_record,
            valid_record | {"precinct": "7.5"},
            {"incident_key": "U", "x_coord_cd": "1,000"},
        ],
    )
    result = quarantine_records(raw_df, str(tmp_path))
    assert collect_sorted_rows(result.accepted) == collect_sorted_rows(raw_df)[:1]
    assert (
        collect_sorted_rows(result.quarantined, *raw_df.columns)
        == collect_sorted_rows(raw_df)[1:]
    )
    assert collect_sorted_rows(result.quarantined, "seq", "reasons") == [
        (1, ["repeated_key", "bad_precinct"]),
        (2, ["missing_key", "bad_date", "bad_time", "bad_x_coord_cd"]),
    ]


def test_duplicate_conflicts_compare_cleaned_values(spark):
    records = [
        {
            "incident_key": "1",
            "occur_date": "7/4/2021",
            "boro": "bronx",
            "precinct": "40.0",
        },
        {
            "incident_key": "1 ",
            "occur_date": "2021-07-04",
            "boro": "THE BRONX",
            "precinct": "040",
        },
        {"incident_key": "2", "boro": "QUEENS", "latitude": "40.7"},
        {"incident_key": "2", "latitude": "40.8"},
        {"incident_key": "3"},
    ]
    conflicts = find_duplicate_conflicts(make_raw_records(spark, records))
    assert collect_sorted_rows(conflicts) == [
        ("1", 2, 0, 1, 1, ""),
        ("2", 2, 2, 3, 2, "boro,latitude"),
    ]
