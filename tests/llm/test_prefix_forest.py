"""Test LSH forest nearest-neighbour search against brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.llm import prefix_forest, queries
from blotter.llm.prefix_forest import LshForest, find_nearest_neighbours
from tests.compare import collect_sorted_rows
from tests.llm.builders import (
    make_df_from_rows,
    read_parquet_rows,
    add_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(points, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2400, 32))
    if kind == "uneven":
        points = points * rng.uniform(0.1, 10, (2400, 1)) + 100
    if kind == "clustered":
        points = 0.05 * points + points[rng.integers(40, size=2400)]
        points[:800] = points[0]
    return points.astype(np.float32)


@pytest.mark.parametrize("kind", ["even", "uneven", "clustered"])
def test_recall_across_multiple_shards_and_query_blocks(spark, kind):
    vectors = make_df_from_rows(
        spark, VECTOR_SCHEMA, enumerate(generate_vectors(kind).tolist())
    )
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), shard_rows=1000, block_queries=30
    )
    assert (
        compute_recall(
            result.collect(),
            find_exact_neighbours(generate_vectors(kind), range(0, 2400, 50)),
        )
        >= 0.95
    )


def test_full_recall_matches_exact_search_and_breaks_ties_by_smallest_id(spark):
    points = np.random.default_rng(1).integers(1, 4, (300, 4)).astype(np.float32)
    vectors = make_df_from_rows(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    result = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), recall=1, shard_rows=100
    )
    assert collect_sorted_rows(result) == find_exact_neighbours(
        points, range(0, 300, 20)
    )


def test_query_in_tight_cluster_scores_few_candidates(monkeypatch):
    points = generate_vectors("clustered").astype(float)
    scored = []
    original_nearest = prefix_forest._nearest
    monkeypatch.setattr(
        prefix_forest,
        "_nearest",
        lambda *args: scored.extend(args[2]) or original_nearest(*args),
    )
    LshForest(np.arange(2400), points, trees=64, seed=0).search(
        points[2000], 2000, 10, 0.95
    )
    assert 10 <= len(scored) < 120


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = add_conflicting_columns(
        make_df_from_rows(
            spark, VECTOR_SCHEMA, [*valid_rows, *enumerate(invalid_embeddings, 10)]
        ),
        "shard",
        "score",
        "rank",
    )
    assert collect_sorted_rows(find_nearest_neighbours(vectors, vectors)) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_parquet_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = find_exact_neighbours(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 100)
    )
    assert (
        compute_recall(
            queries.embedding_neighbours(spark, sample_dir).collect(), expected
        )
        >= 0.9
    )
