"""Spatial queries for incident locations, hotspots and near repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import maps, near_repeats
from blotter.operators.selection import (
    DEFAULT_SELECTION,
    select_incidents_on_grid,
    select_incidents,
)
from blotter.runtime import new_scratch_path
from blotter.sources.tables import read_warehouse_tables, overwrite_table


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return counts of selected incidents per tile at zoom levels 10 to 15, so maps need no sampling."""
    tile_counts_df = maps.count_by_tile(
        select_incidents(read_warehouse_tables(spark, data_dir))
    )
    return overwrite_table(tile_counts_df, new_scratch_path(spark, "tiles"))


def map_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of selected incidents per square mile on a 250-foot grid."""
    return maps.compute_density_surface(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir)).where(
            DEFAULT_SELECTION.matches()
        )
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-density 500-foot grid cells into connected regions."""
    return maps.find_hotspot_regions(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents within 500 feet in the previous seven days and find the nearest."""
    return near_repeats.count_prior_neighbours(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into chains (connected components) by linking pairs within 500 feet and seven days."""
    return near_repeats.build_incident_chains(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct incident sites by year and borough, with totals across each dimension."""
    return maps.estimate_distinct_sites(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def approx_frequent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with frequent incidents and their approximate counts."""
    return maps.find_frequent_sites(
        select_incidents_on_grid(read_warehouse_tables(spark, data_dir))
    )


def approx_map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's map centre and bounds from coordinate quantiles, which are robust to outliers."""
    return maps.estimate_map_bounds(
        select_incidents(read_warehouse_tables(spark, data_dir))
    )
