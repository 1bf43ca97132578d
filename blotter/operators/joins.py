"""Join strategies for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

LARGE_GROUP_ROWS = 10_000
MAX_BROADCAST_GROUPS = 1000
MAX_BROADCAST_ROWS = 100_000


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join with ``df`` to be a sort-merge join, regardless of the planner's size estimates.

    The planner estimates from compressed file sizes and ignores rows added by ``explode``, so it may
    broadcast a table that takes a hundred times its estimated size in memory.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    The planner does not know a filter's selectivity until it has started shuffling both sides.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def compute_salt(df: DataFrame, salt_by: str | Column) -> Column:
    """Return a salt that spreads a key's rows across shuffle partitions. ``salt_by`` must vary within the key."""
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(salt_by), lit(num_salts)).cast("int")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of any size with one row per ``key``, using salting to handle skew.

    Each lookup row is replicated only for the salts that occur with its key, so a rare key needs one copy while
    hot or null keys spread across all tasks. ``df`` is read twice. ``how`` must be an inner or left join type.
    """
    salted = df.withColumn("_salt", compute_salt(df, salt_by))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join each row to its group's values, handling skewed group sizes.

    ``groups`` has one row per key, with the group's row count in ``size_col``. Up to a thousand of the largest
    groups are broadcast to avoid shuffling their rows. Every other group is small or holds under a thousandth
    of the rows, and uses a regular join. Both inputs are read more than once, so materialize them first.
    """
    keys = list(keys)
    large_groups = groups.where(col(size_col) > LARGE_GROUP_ROWS)
    if large_groups.isEmpty():
        return df.join(groups, keys)
    broadcast_groups = broadcast(
        large_groups.orderBy(desc(size_col), *keys).limit(MAX_BROADCAST_GROUPS)
    )
    remaining_joined = df.join(broadcast_groups, keys, "left_anti").join(groups, keys)
    return df.join(broadcast_groups, keys).unionByName(remaining_joined)


def left_join_nullable(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable ``key``. Rows with a null key bypass the shuffle to avoid skewing one task."""
    joined = df.where(col(key).isNotNull()).join(lookup, key, "left")
    return joined.unionByName(df.where(col(key).isNull()), allowMissingColumns=True)


def semi_join_batch(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose ``key`` occurs in a materialized batch, using null-safe equality.

    An outer join from the batch would shuffle the whole table. This semi join only scans it, provided the
    planner finds the batch's files small enough to broadcast their keys.
    """
    batch_keys = batch.select(col(key).alias("_wanted"))
    return table.join(batch_keys, col(key).eqNullSafe(col("_wanted")), "left_semi")
