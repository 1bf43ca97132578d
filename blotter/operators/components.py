"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from blotter.operators.joins import join_salted, compute_salt, force_shuffle_join
from blotter.runtime import MaterializationScope, materialize

# Reuse each seed: a star graph of any size collapses in two passes with a fixed node order, but only shrinks
# if the order changes on every pass.
_PASSES_PER_ORDER = 4

# The leader table for this many edges takes a few megabytes in memory. Its files compress too well for their
# size to be a reliable broadcast threshold.
_MOST_BROADCAST_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node linked to another by the undirected ``(a, b)`` edges.

    A component is identified by one of its nodes. Each pass merges every node into its neighbour with the lowest
    hash, until no edges remain. This removes a constant fraction of the nodes per pass, even in a path graph.
    All shuffle joins are salted to avoid skew from high-degree nodes and the leaders of large components.
    """
    with MaterializationScope(edges.sparkSession) as scope:
        edges = scope.store(_normalize_edges(edges))
        merge_history = []
        while edge_count := edges.count():
            can_broadcast = edge_count <= _MOST_BROADCAST_EDGES
            leaders = scope.store(
                _select_leaders(edges, seed=len(merge_history) // _PASSES_PER_ORDER)
            )
            merge_history.append((leaders, can_broadcast))
            lookup = (
                broadcast(leaders) if can_broadcast else force_shuffle_join(leaders)
            )
            contracted = scope.store(_normalize_edges(_contract_edges(edges, lookup)))
            scope.release(edges)
            edges = contracted

        labels = edges.select(
            col("a").alias("node"), col("a").alias("component")
        ).limit(0)
        for leaders, can_broadcast in reversed(merge_history):
            assignments = leaders.where("is_first").select("node", "leader")
            leader_labels = labels.withColumnRenamed("node", "leader")
            if can_broadcast:
                joined = assignments.join(broadcast(leader_labels), "leader", "left")
            else:
                joined = join_salted(
                    force_shuffle_join(assignments),
                    leader_labels,
                    "leader",
                    "node",
                    "left",
                )
            labels = joined.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader, once per distinct neighbour salt. ``is_first`` marks one row per node."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    def salt_endpoint(node_col: str, neighbour_col: str) -> Column:
        return struct(
            col(node_col).alias("node"),
            compute_salt(edges, neighbour_col).alias("salt"),
        )

    endpoints = array(salt_endpoint("a", "b"), salt_endpoint("b", "a"))
    candidates = edges.select(
        inline(endpoints), least(hash_priority("a"), hash_priority("b")).alias("best")
    )
    node_window = Window.partitionBy("node")
    leader = F.min("best").over(node_window)["node"].alias("leader")
    is_first = (col("salt") == F.min("salt").over(node_window)).alias("is_first")
    return (
        candidates.groupBy("node", "salt")
        .agg(F.min("best").alias("best"))
        .select("node", "salt", leader, is_first)
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = edges.withColumns(
        {"a_salt": compute_salt(edges, "b"), "b_salt": compute_salt(edges, "a")}
    )
    for endpoint in ("a", "b"):
        lookup = leaders.select("node", "salt", "leader").toDF(
            endpoint, f"{endpoint}_salt", f"{endpoint}_leader"
        )
        edges = edges.join(lookup, [endpoint, f"{endpoint}_salt"])
    return edges.select(col("a_leader").alias("a"), col("b_leader").alias("b"))
