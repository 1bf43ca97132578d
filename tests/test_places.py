"""Check spatial operators against brute-force results and sketches against their error bounds."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from blotter.operators import maps
from blotter.operators.components import connected_components
from blotter.operators.near_repeats import build_incident_chains, count_prior_neighbours
from blotter.operators.proximity import ProximityConfig, build_label_edges
from blotter.queries import places
from blotter.queries.dashboard_sql import SELECTED
from blotter.queries.places_sql import INCIDENTS_ON_GRID
from blotter.runtime import get_shared_folder
from blotter.sources.folders import Folder
from tests.builders import make_df_from_columns
from tests.compare import collect_sorted_rows, run_sql

FIRST_DAY = datetime.date(1970, 1, 1)

# Use tiny split, window and search batch sizes so that a few hundred points cross every processing boundary.
SMALL_SEARCH_LIMITS = ProximityConfig(
    crowded_above=30, rows_per_window=20, spots_per_search=7
)


def incidents(spark, points):
    keys, xs, ys, days = zip(*points, strict=True)
    dates = [FIRST_DAY + datetime.timedelta(day) for day in days]
    return make_df_from_columns(
        spark, incident_key=keys, x_coord=xs, y_coord=ys, occur_date=dates
    )


def generate_grid_points(count, max_feet, max_days):
    """Generate points on a 100-foot grid around the origin, so many coincide, tie or lie exactly 500 feet apart."""
    randrange = Random(count).randrange
    return [
        (
            str(key),
            randrange(-max_feet, max_feet, 100),
            randrange(-max_feet, max_feet, 100),
            randrange(-max_days, max_days),
        )
        for key in range(count)
    ]


def group_by_label(pairs):
    """Group (member, label) pairs into one set of members per label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(edges):
    """Compute reference connected components by naive set merging."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *[(200, leaf) for leaf in range(201, 400)],
    ]
    edges += [tuple(rng.sample(range(500, 560), 2)) for _ in range(30)]
    a, b = zip(*edges, *edges, strict=True)
    assert group_by_label(
        connected_components(make_df_from_columns(spark, a=a, b=b)).collect()
    ) == find_connected_components(edges)


def test_components_match_reference_when_switching_from_shuffle_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("blotter.operators.components._MOST_BROADCAST_EDGES", 10)
    edges = [
        *pairwise(range(40)),
        *[(100, leaf) for leaf in range(101, 130)],
        (200, 201),
    ]
    a, b = zip(*edges, strict=True)
    assert group_by_label(
        connected_components(make_df_from_columns(spark, a=a, b=b)).collect()
    ) == find_connected_components(edges)


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    existing_paths = set(shared_folder.paths("*"))
    connected_components(make_df_from_columns(spark, a=range(8), b=range(1, 9)))
    assert len(set(shared_folder.paths("*")) - existing_paths) == 1


def test_long_chain_and_giant_component_are_not_split(spark):
    line_points = [(f"line {step:03}", 500 * step, 100_000, 0) for step in range(120)]
    grid_points = [
        (f"giant {x:02} {y:02}", 500 * x, 500 * y, 0)
        for x in range(25)
        for y in range(25)
    ]
    points_df = incidents(spark, line_points + grid_points)
    chains_df = (
        build_incident_chains(points_df).groupBy("chain_key", "chain_size").count()
    )
    assert collect_sorted_rows(chains_df) == [
        ("giant 00 00", 625, 625),
        ("line 000", 120, 120),
    ]
    regions_df = (
        maps.find_hotspot_regions(points_df, times_mean=1)
        .groupBy("region_x", "region_y", "region_cells")
        .count()
    )
    assert collect_sorted_rows(regions_df) == [(0, 0, 625, 625), (0, 200, 120, 120)]


def test_kernel_density_peaks_at_site_and_excludes_radius_boundary(spark):
    site_df = make_df_from_columns(spark, x_coord=[-250] * 2, y_coord=[0] * 2)
    surface = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(maps.compute_density_surface(site_df))
    }
    peak = 2 * 3 * 5280**2 / (math.pi * 1000**2)
    assert surface[-250, 0] == pytest.approx((2, peak)) and surface[
        250, 0
    ] == pytest.approx((2, peak * 0.75**2))
    assert len(surface) == 45 and (750, 0) not in surface
    assert sum(density for _, density in surface.values()) * (
        250 / 5280
    ) ** 2 == pytest.approx(2, rel=0.01)


@pytest.mark.parametrize(("feet", "days"), [(2500, 40), (400, 5)])
def test_prior_neighbours_match_brute_force(spark, configure, feet, days):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    points = generate_grid_points(700, feet, days)
    expected = []
    for key, x, y, day in points:
        candidates = [
            (math.sqrt((x - u) ** 2 + (y - v) ** 2), other_key)
            for other_key, u, v, d in points
            if 1 <= day - d <= 7
        ]
        neighbours = [candidate for candidate in candidates if candidate[0] <= 500]
        expected.append(
            (key, len(neighbours), *min(neighbours, default=(None, None))[::-1])
        )
    assert collect_sorted_rows(
        count_prior_neighbours(incidents(spark, points), SMALL_SEARCH_LIMITS)
    ) == sorted(expected)


def test_chains_match_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    points = generate_grid_points(500, 2500, 40)
    edges = [
        (p[0], q[0])
        for p in points
        for q in points
        if math.dist(p[1:3], q[1:3]) <= 500 and abs(p[3] - q[3]) <= 7
    ]
    chains_df = build_incident_chains(
        incidents(spark, points), SMALL_SEARCH_LIMITS
    ).select("incident_key", "chain_key", "chain_size")
    assert collect_sorted_rows(chains_df) == sorted(
        (key, min(chain), len(chain))
        for chain in find_connected_components(edges)
        for key in chain
    )


def test_chains_stay_connected_across_blocks_and_skewed_block_splits(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    points = generate_grid_points(1500, 1700, 10)
    edges = [
        (p[0], q[0])
        for p in points
        for q in points
        if math.dist(p[1:3], q[1:3]) <= 200 and abs(p[3] - q[3]) <= 1
    ]
    chains_df = build_incident_chains(
        incidents(spark, points),
        ProximityConfig(200, 1, crowded_above=1, rows_per_window=50),
    )
    expected = sorted(
        (key, min(chain), len(chain))
        for chain in find_connected_components(edges)
        for key in chain
    )
    assert (
        collect_sorted_rows(chains_df, "incident_key", "chain_key", "chain_size")
        == expected
    )


def test_edge_count_is_bounded_by_point_count(spark):
    points_df = spark.range(1000).selectExpr(
        "1000 + id % 10 * 200 AS x",
        "1000 + id DIV 10 % 10 * 200 AS y",
        "int(id DIV 100 * 3) AS day",
        "1L AS weight",
        "string(id) AS label",
    )
    edges = collect_sorted_rows(build_label_edges(points_df, ProximityConfig()))
    assert find_connected_components(edges) == {frozenset(map(str, range(1000)))}
    assert len(edges) <= 1000


def test_counts_are_exact_for_dense_cluster_with_billions_of_neighbour_pairs(spark):
    side, days = 150, 5
    dense_df = spark.range(side * side * days).selectExpr(
        "string(id) AS incident_key",
        f"id % {side} + 1 AS x_coord",
        f"id DIV {side} % {side} AS y_coord",
        f"date_from_unix_date(int(id DIV {side * side})) AS occur_date",
    )
    counts_df = (
        count_prior_neighbours(dense_df)
        .groupBy("forerunner_count", "nearest_feet")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (day * side * side, 0.0 if day else None, side * side) for day in range(days)
    ]
    assert collect_sorted_rows(
        build_incident_chains(dense_df).select("chain_key", "chain_size").distinct()
    ) == [("0", side * side * days)]


def test_diagonally_adjacent_dense_cells_form_one_region(spark):
    dense_cells = [(-1, 1), (0, 0), (1, -1), (3, -1)]
    sparse_cells = [(x, 9) for x in range(20)]
    cells = [*dense_cells * 9, *sparse_cells]
    points_df = make_df_from_columns(
        spark,
        x_coord=[500 * x + 499 for x, _ in cells],
        y_coord=[500 * y for _, y in cells],
    )
    assert collect_sorted_rows(maps.find_hotspot_regions(points_df)) == [
        (-1, 1, 9, -1, 1, 3, 27),
        (0, 0, 9, -1, 1, 3, 27),
        (1, -1, 9, -1, 1, 3, 27),
        (3, -1, 9, 3, -1, 1, 9),
    ]


def test_approx_distinct_sites_are_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT year(occur_date), boro, count(*), count(DISTINCT (x_coord, y_coord)) FROM {INCIDENTS_ON_GRID}
            WHERE occur_date IS NOT NULL AND boro IS NOT NULL GROUP BY CUBE (1, 2) HAVING count(*) > 0
            ORDER BY 1 NULLS FIRST, 2 NULLS FIRST""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(places.approx_distinct_sites(spark, data_dir)),
        exact_counts.to_pylist(),
        strict=True,
    ):
        *group, site_count = expected.values()
        assert actual == (*group, pytest.approx(site_count, rel=0.03, abs=1))


def assert_frequent_sites(actual_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        (x, y): (estimate, reported_total)
        for x, y, estimate, reported_total in actual_df.collect()
    }
    assert {
        site for site, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for site, metrics in estimates.items():
        assert exact_counts[site] >= 0.001 * total
        assert metrics == (pytest.approx(exact_counts[site], abs=0.0005 * total), total)


def test_frequent_sites_are_within_error_bounds(spark, data_dir):
    points_pdf = run_sql(
        f"SELECT x_coord, y_coord FROM {INCIDENTS_ON_GRID}", data_dir
    ).to_pandas()
    assert_frequent_sites(
        places.approx_frequent_sites(spark, data_dir),
        points_pdf.value_counts().to_dict(),
    )


def test_frequent_sites_are_within_error_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    site = (
        when(col("id") % 3 == 0, -floor(sqrt(col("id") / 4)))
        .otherwise(col("id"))
        .cast("int")
    )
    points_df = spark.range(300_000, numPartitions=7).select(
        site.alias("x_coord"), (-site).alias("y_coord")
    )
    assert_frequent_sites(
        maps.find_frequent_sites(points_df),
        points_df.toArrow().to_pandas().value_counts().to_dict(),
    )


def test_approx_map_bounds_are_within_quantile_rank_error(spark, data_dir):
    points_pdf = run_sql(
        f"FROM {SELECTED} WHERE isfinite(latitude) AND isfinite(longitude)", data_dir
    ).to_pandas()
    bounds = collect_sorted_rows(places.approx_map_bounds(spark, data_dir))
    assert len(bounds) == 2 * points_pdf.boro.nunique()
    for boro, axis, count, *estimates in bounds:
        values = np.sort(points_pdf[points_pdf.boro == boro][axis])
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1
