"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted array of long hashes, whose bits record which side of a random hyperplane a vector lies on.
A query finds its longest prefix match and then shortens the prefix in all trees at once, one bit at a time. It stops
once a vector as close as its worst result would have been found with the target probability (Aumüller et al.,
ESA 2019), so easy queries scan few candidates and hard queries still meet the recall target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from blotter.llm.arrays import concat_ranges

HASH_BITS = 48
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 64,
    shard_rows: int = 16_384,
    block_queries: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate ``k`` nearest Euclidean neighbours.

    Both inputs have ``vec_id`` and ``embedding``. Each true neighbour is found with probability at least ``recall``,
    and ``recall=1`` gives an exact search. ``score`` is the exact distance in double precision, ties are broken by
    the smaller id, and vectors with the query's own id are excluded. Every vector is indexed: they are hash-partitioned
    into forests of about ``shard_rows``, and each forest processes all queries in blocks of about ``block_queries``.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite
    component. Vectors of different dimensions are never neighbours. Duplicate ids are deduplicated, keeping the
    smallest distance. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1 or not 0 < trees < 2 ** (63 - HASH_BITS):
        raise ValueError(
            "k and trees must be positive, and recall above 0 and at most 1"
        )

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(vector_table) or not len(query_table):
            return _RESULT_SCHEMA.empty_table()
        forest = LshForest(
            vector_table["vec_id"].to_numpy(),
            _to_embedding_matrix(vector_table),
            trees,
            seed,
        )
        query_ids = query_table["vec_id"].to_numpy()
        query_rows = zip(query_ids, _to_embedding_matrix(query_table), strict=True)
        results = [
            forest.search(query, query_id, k, recall) for query_id, query in query_rows
        ]
        ids, scores = zip(*results, strict=True)
        columns = (
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        )
        return pa.table(list(columns), schema=_RESULT_SCHEMA)

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shards = vectors.count() // shard_rows + 1
    blocks = queries.count() // block_queries + 1
    index_df = vectors.select(
        "*",
        _hash_partition_id(shards).alias("shard"),
        _explode_partition_ids(blocks).alias("block"),
    )
    query_df = queries.select(
        "*",
        _explode_partition_ids(shards).alias("shard"),
        _hash_partition_id(blocks).alias("block"),
    )
    group_keys = ["dimensions", "shard", "block"]
    cogrouped = index_df.groupBy(*group_keys).cogroup(query_df.groupBy(*group_keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    ).repartition("query_id")
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = rows.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("embedding"),
        size("embedding").alias("dimensions"),
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


class LshForest:
    """LSH index for one shard. All trees share one sorted array, with each hash prefixed by its tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        self._roots = np.arange(trees) << HASH_BITS
        centred = vectors - self._centre
        norms = np.linalg.norm(centred, axis=1)
        self._norm_range = norms.min(), norms.max()
        hashes = np.concatenate(
            [
                root | _pack_sign_bits(centred @ planes)
                for root, planes in zip(self._roots, self._planes)
            ]
        )
        order = np.argsort(hashes)
        self._strings = hashes[order]
        self._rows = order % len(ids)

    def search(
        self, query: np.ndarray, query_id: int, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest candidates visited, nearest first."""
        centred = query - self._centre
        hashes = self._roots | _pack_sign_bits(centred @ self._planes)
        starts = stops = np.searchsorted(self._strings, hashes)
        is_visited = self._ids == query_id
        ids, scores = self._ids[:0], np.zeros(0)
        for depth in range(self._longest_match(hashes, starts), -1, -1):
            suffix_bits = HASH_BITS - depth
            prefixes = hashes >> suffix_bits << suffix_bits
            bounds = np.searchsorted(
                self._strings, [prefixes, prefixes + (1 << suffix_bits)]
            )
            is_candidate = np.zeros_like(is_visited)
            is_candidate[
                self._rows[
                    concat_ranges(
                        np.append(bounds[0], stops), np.append(starts, bounds[1])
                    )
                ]
            ] = True
            rows = np.flatnonzero(is_candidate & ~is_visited)
            is_visited |= is_candidate
            starts, stops = bounds
            distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
            ids, scores = _nearest(ids, scores, self._ids[rows], distances, k)
            if (
                len(ids) == k
                and self._miss_chance(np.linalg.norm(centred), scores[-1], depth)
                < 1 - recall
            ):
                break
        return ids, scores

    def _longest_match(self, hashes: np.ndarray, positions: np.ndarray) -> int:
        """Return the longest common prefix length. In a sorted array, only the two adjacent hashes need checking."""
        adjacent = self._strings[
            np.clip([positions - 1, positions], 0, len(self._strings) - 1)
        ]
        return HASH_BITS - int((adjacent ^ hashes).min()).bit_length()

    def _miss_chance(self, norm: float, radius: float, depth: int) -> float:
        """Upper-bound the probability that a vector within ``radius`` shares no ``depth``-bit prefix with the query."""
        # Use the norm within this shard's range that allows the widest angle at this distance.
        worst_norm = np.clip(np.sqrt(max(norm**2 - radius**2, 0)), *self._norm_range)
        cosine = (
            (norm**2 + worst_norm**2 - radius**2) / (2 * norm * worst_norm)
            if norm * worst_norm
            else -1
        )
        collision_prob = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
        return (1 - collision_prob**depth) ** len(self._roots)


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return (projections > 0) @ (1 << np.arange(HASH_BITS))


def _nearest(
    ids: np.ndarray,
    scores: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into the current results and return the ``k`` nearest distinct ids with their scores."""
    within_cutoff = new_scores <= (scores[-1] if len(scores) == k else np.inf)
    ids = np.append(ids, new_ids[within_cutoff])
    scores = np.append(scores, new_scores[within_cutoff])
    order = np.lexsort((ids, scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
    return ids[order], scores[order]
