"""Queries that train and apply models on the stored incidents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from blotter.models import location_type, precincts
from blotter.models.clustering import cluster_points
from blotter.models.coordinates import repair_coordinates
from blotter.models.forecast import forecast_months
from blotter.operators.selection import analysis_view, select_incidents_on_grid
from blotter.sources.tables import read_warehouse_tables, read_table

log = logging.getLogger(__name__)


def predict_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each incident occurred indoors and log the holdout error on the latest year."""
    predictions_df = location_type.predict_location_type(
        read_warehouse_tables(spark, data_dir)
    )
    log.info(
        "location type: mean squared error in the test year is %s",
        location_type.holdout_error(predictions_df),
    )
    return predictions_df.drop("loc_of_occur_desc")


def predict_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incident's precinct from its coordinates and log the holdout accuracy on the latest year."""
    predictions_df = precincts.predict_precinct(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )
    log.info(
        "precinct: accuracy in the test year is %s",
        precincts.holdout_accuracy(predictions_df),
    )
    return predictions_df


def forecast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly incident counts by borough for the latest year (alongside actuals) and the following year."""
    return forecast_months(analysis_view(read_warehouse_tables(spark, data_dir)))


def cluster_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to the nearest of sixteen cluster centroids, used as markers on a zoomed-out map."""
    return cluster_points(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def repair_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latitude and longitude, fixing swaps and imputing missing values from grid coordinates."""
    return repair_coordinates(read_table(spark, data_dir, "locations"))
