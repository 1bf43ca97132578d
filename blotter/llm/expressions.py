"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from blotter.functions.columns import complex_literal, named


def text_or_empty(name: str) -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def document_key(docs_df: DataFrame) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text``, allowing for null or duplicate ids.

    The key is never null, sorts by id with nulls last, and is shared only by duplicate rows.
    """
    # Match the type read back from storage, so joins with a stored copy need no cast and can reuse its partitioning.
    key_type = f"struct<unnamed: boolean, doc_id: {docs_df.schema['doc_id'].dataType.simpleString()}, text_hash: bigint>"
    return struct(col("doc_id").isNull(), "doc_id", xxhash64("text")).cast(key_type)


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return struct(*map(named, df.columns))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise inline a projected column into the lambda that reads it and recompute it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def create_text_table(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence[str]]
) -> DataFrame:
    """Create a small DataFrame of strings as a literal in the query plan, so reading it starts no Python worker."""
    fields = ", ".join(f"{name}: string" for name in column_names)
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(complex_literal(records, f"array<struct<{fields}>>"))
    )
