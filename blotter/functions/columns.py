"""General column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, from_json, lit, struct, when


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier. Names derived from data may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks literally."""
    return col(quote_identifier(name))


def complex_literal(value: object, data_type: str) -> Column:
    """Build an array or struct literal, sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(value)), data_type)


def create_label_table(
    spark: SparkSession, name: str, labels: Iterable[str]
) -> DataFrame:
    """Create a DataFrame of fixed labels, so results can include labels that are missing from the data."""
    return spark.range(1, numPartitions=1).select(
        explode(complex_literal(list(labels), "array<string>")).alias(name)
    )


def weighted_mode(value: Column, count: Column) -> Column:
    """Aggregate pre-counted rows to the non-null value with the highest count, breaking ties by lowest value."""
    return F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value.alias("value")))
    )["value"]


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
