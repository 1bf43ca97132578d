"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. ``shingles`` counts all shingles and reduces each document to its set size and a few weighted passages.
2. Documents with identical shingle sets are deduplicated into one set with a copy count.
3. Prefix filtering: with passages sorted rarest first, two sets can only match if their prefixes overlap. Each
   set is replicated to the cells holding its prefix's posting lists, and oversized cells are split into tiles.
4. ``skip_join`` links matching sets within each tile, and connected components merge the results across tiles.

Links are counted and merged locally within each tile, so the pairs in a cluster are never materialized.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from blotter.llm.expressions import bind, document_key, row_struct
from blotter.llm.shingles import find_shared_passages
from blotter.llm.skip_join import link_tile
from blotter.llm.tiles import assign_tiles
from blotter.operators.components import connected_components
from blotter.operators.joins import join_salted
from blotter.runtime import MaterializationScope, materialize

SETS_PER_BLOCK = 1500

# Sets with more passages than this are weighted proportionally higher when sizing blocks.
_PASSAGES_PER_SET = 400


def link_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, n_links)`` for each row.

    Each document is represented by the distinct ``shingle_size``-word shingles of its full ``text``, ASCII
    lower-cased and compared by 64-bit hash. A shorter text forms a single shingle. Two rows are linked when their
    Jaccard similarity is at least ``threshold_pct`` percent (inclusive). ``n_links`` counts the other rows linked
    to a row, and ``component_id`` is the smallest id in its connected component. ``sets_per_block`` only affects
    task size.

    Texts that are null or contain no words have an empty set and no links. Rows with a null id are linked as
    usual, but ``component_id`` is null only if the component has no other id. Duplicate rows link to each other
    and each appears in the output. Empty input returns no rows, and other columns are ignored.
    """
    return _find_components(
        docs_df, shingle_size, threshold_pct, sets_per_block
    ).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep exactly one full row per ``link_near_duplicates`` component, choosing the smallest id."""
    canonical_keys_df = (
        _find_components(docs_df, shingle_size, threshold_pct, SETS_PER_BLOCK)
        .where(col("key") == col("leader"))
        .select("key")
    )
    canonical_df = docs_df.select(
        document_key(docs_df).alias("key"), row_struct(docs_df).alias("row")
    ).join(canonical_keys_df, "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        canonical_df.withColumn("repeat", row_number)
        .where(col("repeat") == 1)
        .select("row.*")
    )


def _find_components(
    docs_df: DataFrame, shingle_size: int, threshold_pct: int, sets_per_block: int
) -> DataFrame:
    """Return ``(key, size, leader, n_links)`` for each row, where ``leader`` is its component's smallest key."""
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return link_tile(tile, threshold_pct)

    with MaterializationScope(docs_df.sparkSession) as scope:
        texts_df, groups_df = find_shared_passages(
            docs_df.select(document_key(docs_df).alias("key"), "text"),
            shingle_size,
            scope,
        )
        sets_df = scope.store(_find_candidate_sets(texts_df, groups_df, threshold_pct))
        tiles = _assign_prefix_tiles(sets_df, sets_per_block).groupBy(
            "cell", "low", "high"
        )
        tile_links_df = scope.store(
            tiles.applyInArrow(
                find_tile_links, "set_id bigint, root bigint, links bigint"
            )
        )
        summary_df = _summarize_links(sets_df, tile_links_df, scope)
        joined_df = join_salted(
            texts_df.select("key", "size", "digest"),
            summary_df,
            "digest",
            "key",
            "left",
        )
        canonical_key = coalesce("leader", "key")
        link_count = coalesce("n_links", lit(0))
        return materialize(
            joined_df.select(
                "key",
                "size",
                canonical_key.alias("leader"),
                link_count.alias("n_links"),
            )
        )


def _find_candidate_sets(
    texts_df: DataFrame, groups_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to reach the threshold, with their ``prefix`` length."""
    by_digest = texts_df.where(col("digest").isNotNull()).groupBy("digest", "size")
    sets_df = by_digest.agg(
        F.min("row").alias("set_id"),
        F.min("key").alias("first_key"),
        F.count("*").alias("copies"),
        min_by("groups", "row").alias("groups"),
    )
    set_columns = ["set_id", "digest", "size", "first_key", "copies"]
    set_groups_df = sets_df.select(*set_columns, explode("groups").alias("group")).join(
        groups_df, "group"
    )
    set_passages_df = set_groups_df.groupBy(*set_columns).agg(
        sort_array(flatten(collect_list("passages"))).alias("passages")
    )
    prefix_length = _prefix_length(col("passages.weight"), col("size"), threshold_pct)
    return set_passages_df.withColumn("prefix", prefix_length).where(col("prefix") > 0)


def _prefix_length(weights: Column, set_size: Column, threshold_pct: int) -> Column:
    """Count the passages whose inclusive suffix weight is at least ``threshold_pct`` percent of ``set_size``."""

    def make_accumulator(suffix_weight: Column, count: Column) -> Column:
        return struct(suffix_weight.alias("rest"), count.alias("count"))

    def accumulate(acc: Column, weight: Column) -> Column:
        suffix_weight = acc["rest"] + weight
        return make_accumulator(
            suffix_weight,
            acc["count"]
            + (100 * suffix_weight >= threshold_pct * set_size).cast("int"),
        )

    return aggregate(
        reverse(weights), make_accumulator(lit(0).cast("bigint"), lit(0)), accumulate
    )["count"]


def _assign_prefix_tiles(sets_df: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign each set to tiles in the cells that its prefix passages hash to.

    Passages are hash-partitioned by anchor (the first document containing them), so the posting lists of a
    near-duplicate cluster mostly share a cell and each set is replicated to few cells. The target cell size is
    a quarter of a block, so most cells do not need splitting.
    """
    cell_count = 4 * sets_df.count() // sets_per_block + 1
    anchors = F.slice("passages.anchor", 1, "prefix")
    cells = transform(anchors, lambda anchor: pmod(xxhash64(anchor), lit(cell_count)))
    load = greatest(size("passages") / _PASSAGES_PER_SET, lit(1.0))
    set_cells_df = sets_df.select(
        "set_id", load.alias("load"), explode(array_distinct(cells)).alias("cell")
    )
    payloads_df = sets_df.select(
        "set_id",
        "size",
        "copies",
        col("passages.passage").alias("passages"),
        col("passages.weight").cast("array<int>").alias("weights"),
        cells.alias("cells"),
    )
    members_df = assign_tiles(
        set_cells_df, "cell", "set_id", col("load"), sets_per_block
    ).join(payloads_df, "set_id")

    def flag_indexed_passages(prefix_cells: Column) -> Column:
        return transform(
            "passages",
            lambda _, index: get(prefix_cells, index).eqNullSafe(col("cell")),
        )

    return members_df.withColumn(
        "is_listed", bind(col("cells"), flag_indexed_passages)
    ).drop("cells", "load")


def _summarize_links(
    sets_df: DataFrame, tile_links_df: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Merge the per-tile results into ``(digest, leader, n_links)`` for each set."""
    components_df = connected_components(
        tile_links_df.select(col("set_id").alias("a"), col("root").alias("b"))
    )
    link_counts_df = tile_links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined_df = sets_df.join(link_counts_df, "set_id", "left").join(
        components_df.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    members_df = scope.store(
        joined_df.select(
            "digest",
            "first_key",
            coalesce("component", "set_id").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    canonical_keys_df = members_df.groupBy("component").agg(
        F.min("first_key").alias("leader")
    )
    return join_salted(members_df, canonical_keys_df, "component", "digest").select(
        "digest", "leader", "n_links"
    )
