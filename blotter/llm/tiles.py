"""Partition pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from blotter.operators.joins import join_salted, force_shuffle_join


def assign_tiles(
    df: DataFrame, group_col: str, member_col: str, load: Column, block_load: int
) -> DataFrame:
    """Replicate each group's members across tiles, so that every pair is compared in exactly one tile.

    Each group is hash-partitioned into blocks whose ``load`` sums to about ``block_load``; most fit in one block.
    Adds the columns ``low`` and ``high``, which with ``group_col`` identify a tile, and ``is_high``. If
    ``low == high``, all pairs in the tile are compared. Otherwise rows with ``is_high`` are compared to those without.
    Single-member groups are dropped. ``df`` is read three times and never broadcast.
    """
    totals = df.groupBy(group_col).agg(
        count("*").alias("members"), F.sum(load).alias("load")
    )
    block_counts = totals.where(col("members") > 1).select(
        group_col, ceil(col("load") / block_load).alias("blocks")
    )
    replicated = join_salted(
        force_shuffle_join(df), block_counts, group_col, member_col
    ).select(
        *df.columns,
        pmod(xxhash64(group_col, member_col), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    return replicated.select(
        *df.columns,
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
        (col("own") > col("other")).alias("is_high"),
    )
