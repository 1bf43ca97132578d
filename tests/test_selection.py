"""Tests for the analysis view, its filters and map sampling."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import rand

from blotter.operators import charts, selection
from blotter.operators.selection import Selection
from blotter.queries.dashboard import sample_map_points
from blotter.queries.dashboard_sql import GEOCODED_POINTS
from blotter.schema import Tables
from blotter.sources.tables import read_warehouse_tables
from tests.builders import day, make_df_from_columns, make_warehouse_tables
from tests.compare import count_row_occurrences, collect_sorted_rows, run_sql

INCIDENTS = [
    {
        "incident_key": "a",
        "occur_date": day("2015-01-01"),
        "boro": "Queens",
        "loc_of_occur_desc": "Inside",
    },
    {
        "incident_key": "b",
        "occur_date": day("2020-12-31"),
        "boro": "Null",
        "loc_of_occur_desc": "Indoors",
    },
    {
        "incident_key": "c",
        "occur_date": day("2021-01-01"),
        "loc_of_occur_desc": "Roof",
        "year": 2016,
    },
    {"incident_key": "d", "boro": "Queens", "year": 2016},
]


@pytest.mark.parametrize(
    ("condition", "arguments", "keys"),
    [
        (selection.in_years, (), "abc"),
        (selection.in_years, (2015, 2020), "ab"),
        (selection.in_years, (2020, None), "bc"),
        (selection.in_years, (2020, 2015), ""),
        (selection.in_borough, (), "abd"),
        (selection.in_borough, ("Queens",), "ad"),
        (selection.in_borough, ("queens",), ""),
        (selection.of_location_type, (), "abc"),
        (selection.of_location_type, ("Indoors",), "a"),
        (selection.of_location_type, ("Roof",), "c"),
        (Selection().matches, (), "ab"),
    ],
)
def test_each_filter_applies_independently_and_excludes_nulls(
    spark, condition, arguments, keys
):
    filtered_df = selection.analysis_view(
        make_warehouse_tables(spark, INCIDENTS)
    ).where(condition(*arguments))
    assert (
        "".join(key for (key,) in collect_sorted_rows(filtered_df, "incident_key"))
        == keys
    )


def test_analysis_view_recomputes_year_and_date_names_but_preserves_month_and_hour(
    spark,
):
    stale_values = {
        "year": 1999,
        "month": 1,
        "month_name": "Jan",
        "day_of_week": "Monday",
        "hour": 5,
    }
    view_df = selection.analysis_view(
        make_warehouse_tables(
            spark,
            [stale_values | {"occur_date": day("2021-07-04"), "occur_time": "23:15"}],
        )
    )
    assert collect_sorted_rows(view_df, *stale_values) == [
        (2021, 1, "Jul", "Sunday", 5)
    ]


def test_top_values_breaks_ties_at_cutoff_by_lowest_value(spark):
    top_df = charts.top_values(
        make_df_from_columns(spark, precinct=[114, 75, 9, 9, None, None, None]),
        "precinct",
        2,
    )
    assert collect_sorted_rows(top_df, "sort_order", "precinct", "incident_count") == [
        (1, 75, 1),
        (2, 9, 2),
    ]


def test_map_sample_is_representative_subset_of_expected_size(spark, data_dir):
    sample = sample_map_points(spark, data_dir).toArrow()
    population = run_sql(GEOCODED_POINTS, data_dir)
    assert sample.num_rows == min(5000, population.num_rows)
    assert count_row_occurrences(sample) <= count_row_occurrences(population)
    for get_strata in (
        lambda pdf: pdf.boro,
        lambda pdf: pdf.occur_date.map(lambda date: date.year),
    ):
        sample_shares, population_shares = (
            get_strata(table.to_pandas()).value_counts(normalize=True)
            for table in (sample, population)
        )
        assert sample_shares.sub(population_shares, fill_value=0).abs().le(0.02).all()


@pytest.mark.parametrize(
    "chosen",
    [Selection(), Selection(2015, 2015, "Queens"), Selection(borough="Nowhere")],
)
def test_map_sample_is_unaffected_by_prefiltering_and_row_order(
    spark, sample_dir, chosen
):
    tables = read_warehouse_tables(spark, sample_dir)
    shuffled_tables = Tables(
        *[table.repartition(5).sortWithinPartitions(rand(1)) for table in tables]
    )
    expected_df = selection.map_sample(tables, chosen, size=5000).limit(10)
    eligible_count = selection.map_points(
        selection.select_incidents(tables, chosen)
    ).count()
    assert collect_sorted_rows(
        selection.map_sample(shuffled_tables, chosen, size=10, at_least=eligible_count)
    ) == collect_sorted_rows(expected_df)


def test_different_seeds_produce_different_samples(spark, sample_dir):
    first_df, second_df = (
        selection.map_sample(
            read_warehouse_tables(spark, sample_dir), size=300, seed=seed
        )
        for seed in (1, 2)
    )
    assert first_df.intersect(second_df).count() < 50
