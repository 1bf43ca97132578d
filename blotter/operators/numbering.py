"""Assign consecutive row numbers without shuffling the data to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, monotonically_increasing_id, spark_partition_id

from blotter.functions.columns import complex_literal
from blotter.runtime import pin

# ``monotonically_increasing_id`` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def add_row_numbers(
    df: DataFrame, output_col: str, *order_by: str | Column, start: int = 1
) -> DataFrame:
    """Add bigint row numbers from ``start`` as ``output_col``, sorted by ``order_by``, which must have no ties."""
    return add_row_numbers_to_pinned(pin(df.orderBy(*order_by)), output_col, start)


def add_row_numbers_to_pinned(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Number rows in their current order, offsetting each partition by the row count of the preceding partitions.

    ``df`` must be derived from ``pin`` through filters and projections only. This ensures that task retries
    and later uses of the result see the same rows at the same partition offsets.
    """
    partition_sizes = dict(
        df.select(spark_partition_id().alias("part")).groupBy("part").count().collect()
    )
    partition_starts = list(
        accumulate(
            (
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ),
            initial=start,
        )
    )
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return df.withColumn(
        output_col,
        get(complex_literal(partition_starts, "array<bigint>"), spark_partition_id())
        + row_offset,
    )
