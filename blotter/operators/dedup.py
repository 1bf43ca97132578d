"""Deduplicate by key, keeping one complete row based on arrival order.

Aggregations are used instead of windows to get map-side combining: even a hot key that accounts for
a third of the table shuffles only one row per input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, max_by, min_by, struct

from blotter.functions.columns import named, quote_identifier


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` values for each key. Null keys are grouped together.

    If given, ``count_col`` names an extra column with the key's row count before deduplication.
    """
    return _keep_one(df, keys, order_by, min_by, count_col)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    return _keep_one(df, keys, order_by, max_by, None)


def _keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    count_col: str | None,
) -> DataFrame:
    payload = struct(*[named(name) for name in df.columns if name not in keys])
    packed = df.select(*keys, struct(*order_by).alias("_order"), payload.alias("_row"))
    deduplicated = packed.groupBy(*keys).agg(
        agg_func("_row", "_order").alias("_row"), count("*").alias("_copies")
    )
    columns = [
        name if name in keys else f"_row.{quote_identifier(name)}"
        for name in df.columns
    ]
    return deduplicated.selectExpr(
        *columns, *([f"_copies AS {count_col}"] if count_col else [])
    )
