"""Deduplicate the one-row-per-incident location table into a place dimension."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from blotter.operators.modeling import deduplicate_locations, assign_place_ids
from blotter.schema import Tables
from blotter.sources.tables import overwrite_table


class PlaceTables(NamedTuple):
    """Distinct places and the incidents that reference them by ``place_id``."""

    places: DataFrame
    incidents: DataFrame


def write_places(tables: Tables, output_dir: str) -> PlaceTables:
    """Overwrite ``places`` and ``incidents`` under ``output_dir``, preserving each incident's location values."""
    places = overwrite_table(
        deduplicate_locations(tables.locations), f"{output_dir}/places"
    )
    return PlaceTables(
        places,
        overwrite_table(assign_place_ids(tables, places), f"{output_dir}/incidents"),
    )
