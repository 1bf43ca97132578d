"""Test the column functions on individual values."""

from __future__ import annotations

import datetime
import math
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from blotter.functions import dates, geo, numbers, text
from tests.builders import day, make_df_from_columns

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply_to_values(spark, function, values):
    return (
        make_df_from_columns(spark, value=values)
        .select(function(col("value")))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_maps(spark, function, cases):
    assert (
        dict(zip(cases, apply_to_values(spark, function, cases), strict=True)) == cases
    )


def test_tidy_treats_uncased_characters_as_word_boundaries(spark):
    cases = {
        "GROCERY/DELI": "Grocery/Deli",
        "o'neil 1st AVE": "O'Neil 1St Ave",
        "a_b _ c__ d_": "A_B _ C__ D_",
        "\t\u00a0two  spaces\x1f\n": "Two  Spaces",
        " plain": "Plain",
        "plain ": "Plain",
        "ǆungla 東京x": "ǅungla 東京X",
        "$1 \\n": "$1 \\N",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.tidy, cases)


def test_tidy_matches_python_on_unicode_3_2_characters_with_simple_case_mappings(spark):
    def has_simple_case_mapping(char):
        forms = (char.lower(), char.upper(), char.title())
        return char not in "Σςσ" and all(
            len(form) == 1 and unicodedata.ucd_3_2_0.name(form, "") for form in forms
        )

    texts = [
        f"{char}a{char}{char}B {char}"
        for char in map(chr, range(0x20000))
        if has_simple_case_mapping(char)
    ]
    results = zip(texts, apply_to_values(spark, text.tidy, texts), strict=True)
    # Unicode 15 and 16 changed the casing of these three characters, so results depend on the Java and Python versions.
    assert {
        raw[0] for raw, normalized in results if normalized != raw.strip().title()
    } <= set("ƛɤჼ")


@few_examples
@given(st.lists(st.text("aZ é1.-_/\t\n\x00"), min_size=200, max_size=200))
def test_tidy_matches_python_on_arbitrary_words_and_separators(spark, texts):
    assert apply_to_values(spark, text.tidy, texts) == [
        value.strip().title() for value in texts
    ]


def test_tidy_handles_long_text(spark):
    long_text = "left/RIGHT, o'neil " * 50_000
    assert apply_to_values(spark, text.tidy, [long_text]) == [long_text.strip().title()]


def test_placeholders_match_whole_values_ignoring_case_and_padding(spark):
    placeholders = dict.fromkeys(
        ["UNKNOWN", " u ", "NONE", "NA", "n/a", "(null)", "", "\u00a0"]
    )
    non_placeholders = {"nan": "Nan", "NULL": "Null", "UNKNOWN ST": "Unknown St"}
    assert_maps(spark, text.tidy_or_null, placeholders | non_placeholders)
    assert_maps(
        spark,
        text.is_placeholder,
        dict.fromkeys(placeholders, True) | dict.fromkeys(non_placeholders, False),
    )


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {"5": 5.0, "5.": 5.0, ".5": 0.5, "+1E-2": 0.01, "\u00a0407\n": 407.0}
    invalid = [
        "1,006,000",
        "12D",
        "12f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "٧",
        ".",
        "",
        None,
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=100
    )
)
def test_parse_number_round_trips_finite_doubles(spark, values):
    assert apply_to_values(spark, numbers.parse_number, map(repr, values)) == values


def test_whole_number_returns_null_instead_of_rounding(spark):
    assert_maps(
        spark,
        numbers.whole_number,
        {75.0: 75, -1.0: -1, 75.5: None, 2.0**53: None, 2.0**53 - 1: 2**53 - 1},
    )


def test_nearest_int_rounds_halves_away_from_zero_within_32_bits(spark):
    cases = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        2.4999: 2,
        2147483647.4: 2**31 - 1,
        2147483647.5: None,
        -1e300: None,
    }
    assert_maps(spark, numbers.nearest_int, cases)


def test_parse_date_accepts_only_supported_formats(spark):
    valid = [
        "2024-07-04T00:00:00.000",
        "2024-07-04t23:59:59.999",
        "2024-07-04",
        "7/4/2024",
        "07/04/2024",
    ]
    invalid = [
        "02/30/2024",
        "2023-02-29",
        "2024-7-4",
        "20240704",
        "7/4/24",
        " 2024-07-04",
        "2024-07-04\n",
        "0000-01-01",
    ]
    invalid += ["2024-07-04T24:00:00.000", "2024-07-04T00:00:00", "", None]
    assert_maps(
        spark,
        dates.parse_date,
        dict.fromkeys(valid, day("2024-07-04")) | dict.fromkeys(invalid),
    )


@few_examples
@given(st.lists(st.dates(), min_size=100, max_size=100))
def test_parses_any_date_and_derives_english_month_and_weekday_names(
    spark, input_dates
):
    def parse_date_fields(raw):
        date = dates.parse_date(raw)
        return array(
            date.cast("string"), dates.month_name(date), dates.weekday_name(date)
        )

    actual = apply_to_values(
        spark,
        parse_date_fields,
        [f"{date.month}/{date.day}/{date.year:04d}" for date in input_dates],
    )
    assert actual == [
        [date.isoformat(), f"{date:%b}", f"{date:%A}"] for date in input_dates
    ]


def test_parse_time_requires_seconds_and_truncates_to_minutes(spark):
    valid = {"23:59:59": "23:59", "7:5:3": "07:05", "2:30:00": "02:30"}
    invalid = [
        "24:00:00",
        "1:60:00",
        "1:00:60",
        "12:30",
        "12:30:00.5",
        " 12:30:00",
        "9:15 PM",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_time, valid | dict.fromkeys(invalid))


def test_timestamp_in_daylight_saving_gap_is_preserved(spark):
    def build_timestamp(time_col):
        return dates.epoch_minute_to_timestamp(
            dates.epoch_minute(lit(day("2024-03-10")), time_col)
        )

    assert apply_to_values(spark, build_timestamp, ["02:30"]) == [
        datetime.datetime(2024, 3, 10, 2, 30)
    ]


@pytest.mark.parametrize("tile", [geo.tile_x, geo.tile_y])
def test_point_on_tile_boundary_maps_to_east_or_south_tile(spark, tile):
    assert apply_to_values(spark, lambda degrees: tile(degrees, 10), [0.0]) == [512]


def test_grid_index_floors_positive_and_negative_coordinates(spark):
    assert_maps(
        spark,
        lambda feet: geo.grid_index(feet, 500),
        {-501: -2, -500: -1, -1: -1, 0: 0, 499: 0, 500: 1},
    )


def test_finite_replaces_nan_and_infinities_with_null(spark):
    assert apply_to_values(
        spark, numbers.finite, [math.nan, math.inf, -math.inf, 1.5]
    ) == [None, None, None, 1.5]
