"""Model tests: holdout accuracy against simple baselines, and edge cases."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from blotter.models import location_type, precincts
from blotter.models.clustering import cluster_points
from blotter.models.coordinates import repair_coordinates
from blotter.models.forecast import forecast_months
from blotter.operators.modeling import join_tables
from blotter.operators.selection import select_incidents_on_grid
from blotter.queries import predictions
from blotter.queries.places_sql import INCIDENTS_ON_GRID
from blotter.schema import Tables
from blotter.sources.tables import read_warehouse_tables
from tests.builders import day, make_df_from_columns, make_warehouse_tables
from tests.compare import collect_sorted_rows, run_sql

LATEST_YEAR = 2023
INCIDENT_LOCATION_JOIN = "incidents JOIN locations USING (location_id)"
COORD_COLUMNS = ["x_coord", "y_coord"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def assign_splits(source, has_label_sql, data_dir):
    return run_sql(
        f"""SELECT *, CASE WHEN ({has_label_sql}) IS NOT TRUE THEN 'unlabelled'
                           WHEN year(occur_date) = max(year(occur_date)) FILTER ({has_label_sql}) OVER () THEN 'test'
                           ELSE 'train' END AS role
            FROM {source} WHERE occur_date IS NOT NULL""",
        data_dir,
    ).to_pandas()


def get_location_predictions(spark, data_dir):
    splits_pdf = assign_splits(
        INCIDENT_LOCATION_JOIN, "loc_of_occur_desc IN ('Inside', 'Outside')", data_dir
    )
    return splits_pdf.merge(
        to_pandas(predictions.predict_location_type(spark, data_dir)),
        "outer",
        "incident_key",
    )


def get_precinct_predictions(spark, data_dir):
    splits_pdf = assign_splits(INCIDENTS_ON_GRID, "precinct IS NOT NULL", data_dir)
    return splits_pdf.merge(
        to_pandas(predictions.predict_precinct(spark, data_dir)),
        "outer",
        ["incident_key", "precinct"],
    )


def squared_distances(points, centroids):
    return ((points[:, None].astype(float) - centroids) ** 2).sum(axis=2)


def test_location_model_scores_every_incident_with_date_and_location(spark, data_dir):
    pdf = get_location_predictions(spark, data_dir)
    assert pdf.incident_key.is_unique and pdf.role.equals(pdf.data_role)
    assert pdf.p_inside.between(0, 1).all()
    assert (
        pdf.predicted_type == np.where(pdf.p_inside >= 0.5, "Inside", "Outside")
    ).all()


def test_location_model_matches_or_beats_class_rate_baseline(spark, sample_dir):
    pdf = get_location_predictions(spark, sample_dir).fillna({"loc_classfctn_desc": ""})
    pdf["inside"] = (pdf.loc_of_occur_desc == "Inside").astype(float)
    train = pdf[pdf.role == "train"]
    test = pdf[pdf.role == "test"]
    baseline = test.loc_classfctn_desc.map(
        train.groupby("loc_classfctn_desc").inside.mean()
    )
    assert ((test.p_inside - test.inside) ** 2).mean() <= (
        (baseline - test.inside) ** 2
    ).mean() + 0.002


def test_location_model_does_not_leak_holdout_labels(spark, sample_dir):
    tables = read_warehouse_tables(spark, sample_dir)
    flip_flags_df = tables.incidents.groupBy("location_id").agg(
        (F.year(F.min("occur_date")) == LATEST_YEAR).alias("flip")
    )
    flipped_label = expr(
        "CASE loc_of_occur_desc WHEN 'Inside' THEN 'Outside' WHEN 'Outside' THEN 'Inside' END"
    )
    label = coalesce(when(col("flip"), flipped_label), "loc_of_occur_desc")
    flipped_df = tables.locations.join(flip_flags_df, "location_id").withColumn(
        "loc_of_occur_desc", label
    )
    before_df, after_df = map(
        location_type.predict_location_type,
        (tables, Tables(tables.incidents, flipped_df)),
    )
    assert collect_sorted_rows(
        before_df, "incident_key", "p_inside"
    ) == collect_sorted_rows(after_df, "incident_key", "p_inside")
    assert (
        location_type.holdout_error(before_df)
        < 0.25
        < location_type.holdout_error(after_df)
    )


def test_models_return_defaults_without_training_data(spark):
    incident = {
        "occur_date": day("2020-01-01"),
        "loc_of_occur_desc": "Inside",
        "precinct": 1,
        "x_coord": 1,
        "y_coord": 1,
    }
    tables = make_warehouse_tables(spark, [incident])
    assert collect_sorted_rows(
        location_type.predict_location_type(tables), "data_role", "p_inside"
    ) == [("test", 0.5)]
    assert collect_sorted_rows(precincts.predict_precinct(join_tables(tables))) == [
        ("1", "test", 1, None)
    ]


def test_precinct_model_assigns_each_point_one_label_seen_in_training(spark, data_dir):
    pdf = get_precinct_predictions(spark, data_dir)
    assert pdf.incident_key.is_unique and pdf.role.equals(pdf.data_role)
    assert pdf.predicted_precinct.isin(pdf[pdf.role == "train"].precinct).all()
    assert (pdf.groupby(COORD_COLUMNS).predicted_precinct.nunique() == 1).all()


def test_precinct_model_matches_or_beats_nearest_centroid_baseline(spark, sample_dir):
    pdf = get_precinct_predictions(spark, sample_dir)
    centroids = pdf[pdf.role == "train"].groupby("precinct")[COORD_COLUMNS].median()
    test = pdf[pdf.role == "test"]
    baseline = centroids.index[
        squared_distances(test[COORD_COLUMNS].to_numpy(), centroids.to_numpy()).argmin(
            axis=1
        )
    ]
    assert (test.predicted_precinct == test.precinct).mean() >= (
        baseline == test.precinct
    ).mean()


def test_precinct_model_does_not_leak_holdout_labels(spark, sample_dir):
    incidents_df = select_incidents_on_grid(read_warehouse_tables(spark, sample_dir))
    mislabelled_df = incidents_df.withColumn(
        "precinct", col("precinct") + (F.year("occur_date") == LATEST_YEAR).cast("int")
    )
    before_df, after_df = map(
        precincts.predict_precinct, (incidents_df, mislabelled_df)
    )
    assert collect_sorted_rows(
        before_df, "incident_key", "predicted_precinct"
    ) == collect_sorted_rows(after_df, "incident_key", "predicted_precinct")
    assert (
        precincts.holdout_accuracy(after_df)
        < 0.1
        < 0.8
        < precincts.holdout_accuracy(before_df)
    )


def test_each_borough_gets_two_years_of_finite_forecasts(spark, data_dir):
    pdf = to_pandas(predictions.forecast_monthly_counts(spark, data_dir))
    history_pdf = (
        run_sql(
            f"SELECT boro, year(occur_date) AS year FROM {INCIDENT_LOCATION_JOIN}",
            data_dir,
        )
        .to_pandas()
        .dropna()
    )
    assert (
        len(pdf.drop_duplicates(["boro", "year", "month"]))
        == len(pdf)
        == 24 * history_pdf.boro.nunique()
    )
    assert pdf.forecast_count.between(0, len(history_pdf)).all()
    assert pdf.actual_count.notna().equals(pdf.year == history_pdf.year.max())
    assert pdf.actual_count.sum() == (history_pdf.year == history_pdf.year.max()).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    pdf = to_pandas(predictions.forecast_monthly_counts(spark, sample_dir)).dropna()
    prior_year_counts = run_sql(
        f"""SELECT boro, month(occur_date) AS month, count(*) AS repeated
            FROM {INCIDENT_LOCATION_JOIN} WHERE year(occur_date) = {LATEST_YEAR - 1} GROUP BY ALL""",
        sample_dir,
    )
    pdf = pdf.merge(prior_year_counts.to_pandas(), "left").fillna(0)
    assert (pdf.forecast_count - pdf.actual_count).abs().sum() < (
        pdf.repeated - pdf.actual_count
    ).abs().sum()


def test_forecast_does_not_leak_holdout_year(spark):
    flat_history = [
        ("Old", datetime.date(year, month, 1))
        for year in range(2016, 2020)
        for month in range(1, 13)
    ] * 10
    boroughs, dates = zip(
        *flat_history,
        *[("Old", day("2020-12-01")), ("New", day("2020-12-01"))] * 500,
        strict=True,
    )
    forecasts_df = forecast_months(
        make_df_from_columns(spark, boro=boroughs, occur_date=dates)
    ).where("year = 2020")
    assert [
        count
        for _, count in collect_sorted_rows(forecasts_df, "boro", "forecast_count")
    ] == pytest.approx([0] * 12 + [10] * 12)


def run_forecast(spark, monthly_counts):
    """Forecast one borough from its monthly counts. Input and output are keyed by (year, month)."""
    dates = [
        datetime.date(year, month, 1)
        for (year, month), count in monthly_counts.items()
        for _ in range(count)
    ]
    forecasts_df = forecast_months(
        make_df_from_columns(spark, boro=["Queens"] * len(dates), occur_date=dates)
    )
    return {(row.year, row.month): row.forecast_count for row in forecasts_df.collect()}


def test_forecast_adapts_to_recent_seasonality(spark):
    monthly_counts = {
        (y, m): 160 if y >= 2021 and 6 <= m <= 8 else 100
        for y in range(2016, 2024)
        for m in range(1, 13)
    }
    forecasts = run_forecast(spark, monthly_counts)
    assert (
        sum(
            abs(forecasts[2023, month] - monthly_counts[2023, month])
            for month in range(1, 13)
        )
        <= 0.05 * 1380
    )


def test_forecast_extrapolates_steep_trend(spark):
    forecasts = run_forecast(
        spark,
        {(y, m): 50 * (y - 2015) for y in range(2016, 2024) for m in range(1, 13)},
    )
    assert sum(forecasts[2024, month] for month in range(1, 13)) == pytest.approx(
        5400, rel=0.005
    )


def test_forecast_uses_oldest_year_of_history(spark):
    rng = np.random.default_rng(0)
    monthly_counts = {
        (year, month): rng.poisson(40)
        for year in range(2006, 2024)
        for month in range(1, 13)
    }
    assert (
        abs(
            run_forecast(spark, monthly_counts)[2024, 3]
            - run_forecast(spark, monthly_counts | {(2006, 3): 300})[2024, 3]
        )
        > 0.1
    )


def test_precinct_model_handles_many_small_precincts(spark):
    sites = [
        (precinct, 5000 * (precinct % 40) + 1, 5000 * (precinct // 40))
        for precinct in range(1500)
    ]
    rows = [
        (*site, day(date))
        for site in sites
        for date in ("2020-01-01", "2021-01-01", "2022-01-01")
    ]
    precinct_ids, xs, ys, dates = zip(
        *rows, (39, 900_000, -800_000, day("2022-01-01")), strict=True
    )
    df = make_df_from_columns(
        spark,
        incident_key=range(len(xs)),
        precinct=precinct_ids,
        x_coord=xs,
        y_coord=ys,
        occur_date=dates,
    )
    assert precincts.holdout_accuracy(precincts.predict_precinct(df)) == 1


def test_clustering_assigns_nearest_centroid_and_converges_to_cluster_means(
    spark, data_dir
):
    pdf = to_pandas(predictions.cluster_map_points(spark, data_dir))
    assert sorted(pdf.incident_key) == sorted(
        run_sql(f"FROM {INCIDENTS_ON_GRID}", data_dir)["incident_key"].to_pylist()
    )
    centroids = (
        pdf[["centre_x", "centre_y", "cluster_no"]]
        .drop_duplicates()
        .sort_values(["centre_x", "centre_y"])
    )
    assert list(centroids.cluster_no) == list(
        range(1, min(16, len(pdf[COORD_COLUMNS].drop_duplicates())) + 1)
    )
    points = pdf[COORD_COLUMNS].to_numpy(float)
    costs = ((points - pdf[["centre_x", "centre_y"]].to_numpy()) ** 2).sum(axis=1)
    assert costs == pytest.approx(
        squared_distances(points, centroids.to_numpy()[:, :2]).min(
            axis=1, initial=math.inf
        )
    )
    assert (
        (points - pdf.groupby("cluster_no")[COORD_COLUMNS].transform("mean").to_numpy())
        ** 2
    ).sum() >= 0.99 * costs.sum()


def test_clustering_recovers_16_well_separated_imbalanced_clusters(spark):
    rng = np.random.default_rng(1)
    true_labels = np.repeat(
        np.arange(16), 3 * np.arange(1, 17) ** 2 + 1000 * (np.arange(16) == 0)
    )
    xs, ys = (
        np.column_stack(divmod(true_labels, 4)) * 50_000
        + rng.integers(1, 900, (len(true_labels), 2))
    ).T.tolist()
    clustered_df = cluster_points(
        make_df_from_columns(
            spark, incident_key=true_labels.tolist(), x_coord=xs, y_coord=ys
        )
    )
    assert clustered_df.select("incident_key", "cluster_no").distinct().count() == 16
    assert clustered_df.select("cluster_no").distinct().count() == 16


def test_clustering_uses_points_as_centroids_when_fewer_than_k(spark):
    clustered_df = cluster_points(
        make_df_from_columns(
            spark, incident_key="abc", x_coord=[5, 5, -5], y_coord=[1, 1, 2]
        )
    )
    assert collect_sorted_rows(clustered_df) == [
        ("a", 5, 1, 2, 5.0, 1.0),
        ("b", 5, 1, 2, 5.0, 1.0),
        ("c", -5, 2, 1, -5.0, 2.0),
    ]


def test_repair_imputes_masked_coordinates_within_a_few_feet(spark, sample_dir):
    locations_df = read_warehouse_tables(spark, sample_dir).locations
    is_masked = expr(
        "location_id % 4 = 0 AND latitude BETWEEN 40 AND 41 AND x_coord > 0 AND y_coord > 0"
    )
    masked_latitude = when(is_masked, None).otherwise(col("latitude"))
    repaired_df = repair_coordinates(
        locations_df.withColumn("latitude", masked_latitude)
    )
    pdf = to_pandas(locations_df.where(is_masked)).merge(
        to_pandas(repaired_df), on="location_id", suffixes=("", "_found")
    )
    assert len(pdf) > 2000 and set(zip(pdf.fault, pdf.remedy, strict=True)) == {
        ("missing", "from_grid")
    }
    assert (
        np.hypot(
            pdf.latitude - pdf.latitude_found, pdf.longitude - pdf.longitude_found
        ).max()
        < 1e-5
    )


def test_repair_detects_all_grid_mismatches_without_biasing_fit(spark, sample_dir):
    locations_df = read_warehouse_tables(spark, sample_dir).locations.where(
        "latitude BETWEEN 40 AND 41 AND longitude < -73"
    )
    locations_df = locations_df.where("longitude > -75 AND x_coord > 0 AND y_coord > 0")
    corrupted_latitude = expr(
        "CASE location_id % 50 WHEN 0 THEN latitude + 1 WHEN 1 THEN NULL ELSE latitude END"
    )
    repaired_df = repair_coordinates(
        locations_df.withColumn("latitude", corrupted_latitude)
    )
    pdf = to_pandas(locations_df).merge(
        to_pandas(repaired_df), on="location_id", suffixes=("", "_found")
    )
    assert (pdf.fault == "misplaced").equals(pdf.location_id % 50 == 0)
    assert (
        np.hypot(pdf.latitude - pdf.latitude_found, pdf.longitude - pdf.longitude_found)
        .lt(1e-5)
        .all()
    )


def test_repair_handles_each_fault_type_and_is_robust_to_grid_outliers(spark):
    def make_location(x, y, latitude, longitude):
        return {
            "x_coord": x,
            "y_coord": y,
            "latitude": latitude,
            "longitude": longitude,
        }

    invalid_rows = [
        make_location(None, None, -74.0, 40.7),
        make_location(50, 50, 0.0, 0.0),
        make_location(0, 0, 0.0, 0.0),
        make_location(10**9, 5, math.nan, -74.0),
    ]
    valid_rows = [
        make_location(x, y, 40.7 + y / 1000, -74 + (x + y) / 1000)
        for x in range(1, 9)
        for y in range(1, 9)
    ]
    repaired_rows = collect_sorted_rows(
        repair_coordinates(
            make_warehouse_tables(
                spark,
                [*invalid_rows, make_location(10**9, 5, 40.7, -74.0), *valid_rows],
            ).locations
        )
    )
    assert repaired_rows[:5] == [
        (1, "swapped", "swap", 40.7, -74.0),
        (2, "outside_city", "from_grid", pytest.approx(40.75), pytest.approx(-73.9)),
        (3, "outside_city", None, None, None),
        (4, "missing", None, None, None),
        (5, None, None, 40.7, -74.0),
    ]


def test_repair_returns_each_location_once_with_finite_coordinates_unless_unrepairable(
    spark, data_dir
):
    pdf = to_pandas(predictions.repair_map_points(spark, data_dir))
    assert sorted(pdf.location_id) == sorted(
        run_sql("FROM locations", data_dir)["location_id"].to_pylist()
    )
    assert np.isfinite(pdf.latitude + pdf.longitude).equals(
        pdf.fault.isna() | pdf.remedy.notna()
    )
