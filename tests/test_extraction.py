"""Test validation, fetch completeness and snapshot extraction for recorded JSON responses."""

from __future__ import annotations

import json

import pytest

from blotter.plans.extract import extract_snapshot, read_raw_snapshot
from blotter.queries.catalog import QUERIES
from blotter.sources import snapshots
from blotter.sources.fetches import summarize_fetches, find_shifted_keys, trace_pages
from blotter.sources.json_pages import (
    SOURCE_COLUMNS,
    map_keys_to_columns,
    profile_json_keys,
    parse_responses,
    explode_records,
)
from tests.builders import make_page, make_responses, write_tables
from tests.compare import collect_sorted_rows


def make_records_with_keys(*keys):
    return [{"incident_key": key} for key in keys]


@pytest.mark.parametrize(
    "columns", [None, {"a": "a"}, {"other": "other"}], ids=["map", "read", "skipped"]
)
def test_accepts_only_well_formed_json_arrays_of_objects(spark, columns):
    valid_bodies = ["[]", " [ {} ]\n", '[{"a":"]"},{"a":{"b":[1]}}]', '[{"a":"0"}]']
    # Deliberately malformed for this test.
    invalid_bodies = [
        None,
        "",
        "null",
        "{}",
        '{"a":"b"}',
        "[1]",
        '["a"]',
        "[null]",
        "[[]]",
        "[{},3]",
        '[{"a":"b"}',
        "[{},]",
    ]
    invalid_bodies += [
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        '[],[{"a":"0"}]]',
        "[{'a':'b'}]",
        '[{"a":NaN}]',
        '[{"a":"\n"}]',
    ]
    invalid_bodies += [
        '[""]',
        '[{"a":"\n}]',
        '[{"a":"\\x}]',
        '[{"a":01}]',
        '[{"a":[1,]}]',
        '[{"a":{"b":x}}]',
        '[{"a":1,}]',
    ]
    pages = [make_page(0, body) for body in valid_bodies + invalid_bodies] + [
        make_page(0, "[]", http_status=status) for status in (500, None)
    ]
    accepted_df = parse_responses(make_responses(spark, pages), columns).where(
        "records IS NOT NULL"
    )
    assert collect_sorted_rows(accepted_df, "response_id", "body") == list(
        enumerate(valid_bodies)
    )


def test_values_are_preserved_as_text_and_duplicate_keys_use_last_value(spark):
    body = '[{"boro":"a","b\\u006fro":" b\\n","BORO":"c","precinct":75,"latitude":{"x":[true,null]},"occur_time":""}]'
    records_df = explode_records(
        parse_responses(make_responses(spark, [make_page(0, body)]), SOURCE_COLUMNS), []
    )
    actual = collect_sorted_rows(
        records_df, "boro", "precinct", "latitude", "occur_time", "longitude"
    )
    assert actual == [(" b\n", "75", '{"x":[true,null]}', "", None)]


def test_profile_json_keys_counts_each_record_once_per_key(spark):
    body = '[{"latitude":"1","latitude":null,"straße":"","geo":{"inner":1}},{"Latitude":"2"}]'
    assert collect_sorted_rows(
        profile_json_keys(make_responses(spark, [make_page(0, body)]))
    ) == [
        ("Latitude", "Latitude", 1, 1),
        ("geo", "GEO", 1, 1),
        ("latitude", "Latitude", 1, 0),
        ("straße", "STRASSE", 1, 1),
    ]


def test_fetch_ends_at_first_partial_or_missing_page(spark):
    full_page = make_records_with_keys("1", "2")
    pages = [
        *[
            make_page(0, None, http_status=None),
            make_page(0, full_page),
            make_page(0, []),
            make_page(1, []),
            make_page(2, full_page),
        ],
        *[make_page(0, full_page, fetch_id=2), make_page(2, [], fetch_id=2)],
        make_page(1, [], fetch_id=3),
        make_page(0, full_page, fetch_id=4),
    ]
    assert collect_sorted_rows(
        summarize_fetches(trace_pages(make_responses(spark, pages)))
    ) == [
        (1, "complete", 2, 2, None, 5, 1),
        (2, "failed", 1, 2, 1, 2, 0),
        (3, "failed", 0, 0, 0, 1, 0),
        (4, "failed", 1, 2, 1, 1, 0),
    ]


def test_snapshot_contains_only_complete_fetches_with_one_column_per_key(
    spark, tmp_path
):
    pages = [
        make_page(1, [{"incident_key": "3", "weapon": "none found"}]),
        make_page(0, make_records_with_keys("1", "1")),
        make_page(0, [{"incident_key": "lost", "unseen": "x"}] * 2, fetch_id=2),
    ]
    result = extract_snapshot(make_responses(spark, pages), str(tmp_path))
    assert (result.row_count, result.failed_fetch_count) == (3, 1)
    assert collect_sorted_rows(result.failed_fetches, "fetch_id", "resume_page_no") == [
        (2, 1)
    ]
    assert result.headers[-4:] == ["Y_COORD_CD", "Latitude", "Longitude", "WEAPON"]
    assert collect_sorted_rows(
        read_raw_snapshot(spark, str(tmp_path)),
        "page_no",
        "record_no",
        "incident_key",
        "weapon",
    ) == [
        (0, 0, "1", None),
        (0, 1, "1", None),
        (1, 0, "3", "none found"),
    ]


def test_extracts_same_records_with_broadcast_joins_disabled(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    responses_df = make_responses(
        spark,
        [
            make_page(0, make_records_with_keys("1", "2")),
            make_page(0, make_records_with_keys("8", "9")),
            make_page(1, make_records_with_keys("3")),
        ],
    )
    assert collect_sorted_rows(
        extract_snapshot(responses_df, str(tmp_path)).snapshot, "incident_key"
    ) == [("1",), ("2",), ("3",)]


def test_least_frequent_keys_over_limit_go_to_overflow_column(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(snapshots, "MOST_EXTRA_COLUMNS", 1)
    responses_df = make_responses(
        spark,
        [
            make_page(0, [{"a": "1", "b": 2.5, "z": "3"}, {}]),
            make_page(1, [{"z": "4", "boro": "x"}]),
        ],
    )
    snapshot = extract_snapshot(responses_df, str(tmp_path)).snapshot
    overflow_json = '[["b","2.5"],["a","1"]]'
    assert collect_sorted_rows(snapshot, "Z", snapshots.OTHER_FIELDS) == [
        (None, None),
        ("3", overflow_json),
        ("4", None),
    ]


@pytest.mark.parametrize("name", ["extract_raw_snapshot", "stream_ingest_pages"])
def test_numeric_literals_are_preserved_verbatim(spark, tmp_path, name):
    json_literals = {
        "incident_key": "212345678.0",
        "latitude": "40.810",
        "longitude": "-73.92000000000000123",
        "x_coord_cd": "1e400",
        "y_coord_cd": "-0",
        "location_desc": '{"at":[1.50,"2.50"]}',
    }
    body = (
        "[{"
        + ", ".join(f'"{key}" : {text} ' for key, text in json_literals.items())
        + ',"boro":"\\": 1.50,"}]'
    )
    folder = write_tables(tmp_path, {"api_pages": [make_page(0, body, response_id=1)]})
    assert collect_sorted_rows(
        QUERIES[name](spark, folder), *json_literals, "boro"
    ) == [(*json_literals.values(), '": 1.50,')]


def test_colliding_column_names_get_numeric_suffixes():
    keys = ["boro", "BORO", "Boro", "year", ""]
    columns = map_keys_to_columns(keys, reserved=["year"])
    assert [columns[key] for key in keys] == [
        "boro",
        "BORO_2",
        "BORO_3",
        "YEAR_2",
        "_2",
    ]


def test_detects_keys_shifted_between_requests(spark):
    pages = [
        make_page(0, None, http_status=503),
        make_page(0, make_records_with_keys("1", "2")),
        make_page(0, make_records_with_keys("1", "3")),
        make_page(1, make_records_with_keys(" 2", "4", "4")),
        make_page(0, make_records_with_keys("1"), fetch_id=2),
    ]
    assert collect_sorted_rows(find_shifted_keys(make_responses(spark, pages))) == [
        (1, "2", "on_several_pages", 0, 1),
        (1, "3", "only_in_a_later_answer", 0, 0),
    ]


@pytest.mark.parametrize("columns", [None, SOURCE_COLUMNS], ids=["map", "struct"])
def test_validation_matches_python_json_on_truncated_or_corrupted_bodies(
    spark, columns
):
    def is_valid_body(body):
        try:
            value = json.loads(body)
        except ValueError:
            return False
        return isinstance(value, list) and all(
            isinstance(record, dict) for record in value
        )

    # Deliberately corrupt a valid body by truncating it or changing one character.
    valid_body = '[{"boro":"a\\"b","precinct":-7.5e1,"geo":{"x":[true,null]}}, {"incident_key":[{}],"note":""},{}]'
    bodies = {
        valid_body[:end] + suffix
        for end in range(len(valid_body) + 1)
        for suffix in ("", "]", "}]", '"}]', "\n}]")
    }
    bodies |= {
        valid_body[:i] + char + valid_body[i + 1 :]
        for i in range(len(valid_body) + 1)
        for char in ["", *'[]{}",:\\\n0 ']
    }
    accepted_df = parse_responses(
        make_responses(spark, [make_page(0, body) for body in bodies]), columns
    ).dropna(subset="records")
    assert {body for (body,) in collect_sorted_rows(accepted_df, "body")} == set(
        filter(is_valid_body, bodies)
    )
