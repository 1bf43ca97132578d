"""Normalize cleaned incidents into the incidents and locations tables, and join them back together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64
from pyspark.sql.types import StructType

from blotter.functions.numbers import nearest_int, parse_number
from blotter.operators.joins import join_skewed_groups, left_join_nullable
from blotter.operators.numbering import add_row_numbers_to_pinned
from blotter.schema import INCIDENTS, LOCATIONS, PLACE_COLUMNS, Tables


def conform_to_schema(
    df: DataFrame, schema: StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the ``schema`` columns, filling missing ones with null, then append the ``carry`` columns."""
    existing_columns = set(df.columns)
    cast_exprs = [
        f"CAST({field.name if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return df.selectExpr(*cast_exprs, *carry)


def assign_location_ids(pinned_df: DataFrame, start: int = 1) -> DataFrame:
    """Drop incidents with a null key and assign sequential location IDs from ``start``, in pinned order."""
    return add_row_numbers_to_pinned(
        pinned_df.where(col("incident_key").isNotNull()), "location_id", start
    )


def build_locations(numbered_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build one location row per cleaned, numbered incident, rounding codes and grid coordinates to integers."""
    integer_sources = {
        "precinct": ("precinct", col("precinct")),
        "jurisdiction_code": (
            "jurisdiction_code",
            parse_number(col("jurisdiction_code")),
        ),
        "x_coord": ("x_coord_cd", col("x_coord_cd")),
        "y_coord": ("y_coord_cd", col("y_coord_cd")),
    }
    existing_columns = set(numbered_df.columns)
    integer_columns = {
        name: nearest_int(value)
        for name, (source, value) in integer_sources.items()
        if source in existing_columns
    }
    return conform_to_schema(numbered_df.withColumns(integer_columns), LOCATIONS, carry)


def split_tables(numbered_df: DataFrame, carry: Sequence[str] = ()) -> Tables:
    """Split cleaned, numbered records into incidents and locations, keeping ``carry`` columns on the incidents."""
    return Tables(
        conform_to_schema(numbered_df, INCIDENTS, carry), build_locations(numbered_df)
    )


def join_tables(tables: Tables) -> DataFrame:
    """Left join incidents to locations on ``location_id``, returning the stored columns of both tables."""
    return left_join_nullable(*tables, "location_id").select(
        *INCIDENTS.names, *PLACE_COLUMNS
    )


def find_orphan_locations(tables: Tables) -> DataFrame:
    """Return the locations that no incident references."""
    return tables.locations.join(
        tables.incidents.select("location_id").distinct(), "location_id", "left_anti"
    )


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate locations on ``PLACE_COLUMNS``, using each group's minimum ``location_id`` as its ``place_id``."""
    places = locations.groupBy(*PLACE_COLUMNS).agg(
        F.min("location_id").alias("place_id"), count("*").alias("location_count")
    )
    return places.select("place_id", *PLACE_COLUMNS, "location_count")


def assign_place_ids(tables: Tables, places: DataFrame) -> DataFrame:
    """Replace each incident's ``location_id`` with the ``place_id`` from a stored ``deduplicate_locations`` table."""
    # Struct equality is null-safe and treats NaNs as equal. The hash is the first join key because it sorts faster.
    join_keys = [
        xxhash64(*PLACE_COLUMNS).alias("hash"),
        struct(*PLACE_COLUMNS).alias("place"),
    ]
    place_lookup = places.select(*join_keys, "place_id", "location_count")
    place_ids = join_skewed_groups(
        tables.locations.select(*join_keys, "location_id"),
        place_lookup,
        ["hash", "place"],
        "location_count",
    )
    columns = [
        "place_id" if name == "location_id" else name for name in INCIDENTS.names
    ]
    return left_join_nullable(tables.incidents, place_ids, "location_id").select(
        *columns
    )
