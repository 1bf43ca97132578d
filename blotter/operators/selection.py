"""Build the analysis view over the stored tables and apply the dashboard filters to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, lit, make_date, xxhash64

from blotter.functions.dates import month_name, weekday_name
from blotter.operators.joins import broadcast_if_small, left_join_nullable
from blotter.schema import YEAR_PARTITION, Tables

ALL = "All"

# Dashboard display labels for the two stored location types.
LOCATION_LABELS = {"Inside": "Indoors", "Outside": "Outdoors"}
STORED_LOCATION_TYPES = {label: stored for stored, label in LOCATION_LABELS.items()}

VIEW_INCIDENT_COLUMNS = (
    "incident_key",
    "occur_date",
    "occur_time",
    "year",
    "month",
    "month_name",
    "day_of_week",
    "hour",
)
VIEW_LOCATION_COLUMNS = (
    "boro",
    "precinct",
    "loc_of_occur_desc",
    "loc_classfctn_desc",
    "location_desc",
    "latitude",
    "longitude",
)
MAP_COLUMNS = (
    "incident_key",
    "occur_date",
    "boro",
    "loc_classfctn_desc",
    "latitude",
    "longitude",
)
MAP_SAMPLE_SIZE = 5000
MAP_SAMPLE_SEED = 42


def analysis_view(tables: Tables, carry: Sequence[str] = ()) -> DataFrame:
    """Left join incidents to locations, returning the view columns and the ``carry`` columns of either table.

    Year, month name and weekday are recomputed from the date, because stored values may be stale; month
    and hour stay as stored. Neither side is small, so the join strategy is left to the planner. It becomes an
    inner join under any selection, and adaptive query execution handles skew on ``location_id``.
    """
    date = col("occur_date")
    is_partitioned = YEAR_PARTITION in tables.incidents.columns
    calendar_columns = {
        "year": col(YEAR_PARTITION) if is_partitioned else F.year(date),
        "month_name": month_name(date),
        "day_of_week": weekday_name(date),
    }
    joined = left_join_nullable(*tables, "location_id")
    return joined.withColumns(calendar_columns).select(
        *VIEW_INCIDENT_COLUMNS, *VIEW_LOCATION_COLUMNS, *carry
    )


def in_years(first: int | None = None, last: int | None = None) -> Column:
    """Match dates in the inclusive year range; ``None`` leaves that end unbounded.

    The bounds are applied to the date for Parquet predicate pushdown, and to the year for partition pruning.
    """
    date, year = col("occur_date"), col("year")
    predicate = date.isNotNull()
    if first is not None:
        predicate &= (year >= first) & (date >= make_date(lit(first), lit(1), lit(1)))
    if last is not None:
        predicate &= (year <= last) & (date <= make_date(lit(last), lit(12), lit(31)))
    return predicate


def in_borough(borough: str = ALL) -> Column:
    """Match the given borough; ``All`` matches any non-null borough."""
    return col("boro").isNotNull() if borough == ALL else col("boro") == borough


def of_location_type(label: str = ALL) -> Column:
    """Match the location type displayed as ``label``; ``All`` matches any non-null type."""
    location_type = col("loc_of_occur_desc")
    return (
        location_type.isNotNull()
        if label == ALL
        else location_type == STORED_LOCATION_TYPES.get(label, label)
    )


@dataclass(frozen=True)
class Selection:
    """Dashboard filter settings. Even the default excludes incidents with a null date, borough or location type."""

    year_from: int | None = None
    year_to: int | None = None
    borough: str = ALL
    location_label: str = ALL

    def matches(self) -> Column:
        """Return the combined filter predicate for the analysis view."""
        return (
            in_years(self.year_from, self.year_to)
            & in_borough(self.borough)
            & of_location_type(self.location_label)
        )


DEFAULT_SELECTION = Selection()


def select_incidents(
    tables: Tables, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the rows of the analysis view that match ``selection``."""
    return analysis_view(tables).where(selection.matches())


def is_geocoded() -> Column:
    """Check that latitude and longitude are neither null nor NaN. Their ranges are not validated."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ~isnan(latitude)
        & ~isnan(longitude)
    )


def map_points(view: DataFrame) -> DataFrame:
    """Return the geocoded incidents with the columns needed for map markers."""
    return view.where(is_geocoded()).select(*MAP_COLUMNS)


def map_sample(
    tables: Tables,
    selection: Selection = DEFAULT_SELECTION,
    size: int = MAP_SAMPLE_SIZE,
    seed: int = MAP_SAMPLE_SEED,
    at_least: int = 0,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` of the selection's map points, or all of them if there are fewer.

    Taking the lowest seeded key hashes makes the sample independent of row order and task retries. ``at_least`` is
    a known lower bound on the selection's point count, used to pre-filter incidents by hash before the join. The
    threshold targets ``2 * size + 100`` points, so the probability of an undersized sample is below 10^-30.
    If few incidents remain, as they do unless the selection is narrow, they are broadcast to avoid shuffling locations.
    """
    sample_hash = xxhash64(lit(seed), "incident_key")
    target_count = 2 * size + 100
    hash_threshold = 2**64 * target_count // max(at_least, target_count) - 2**63 - 1
    candidates = tables.incidents.where(sample_hash <= hash_threshold)
    if at_least > target_count:
        candidates = broadcast_if_small(candidates)
    points = map_points(
        select_incidents(Tables(candidates, tables.locations), selection)
    )
    return points.orderBy(sample_hash, "incident_key").limit(size)


def has_grid_coordinates() -> Column:
    """Check that the city grid coordinates are non-null and not (0, 0), which marks a failed lookup."""
    x, y = col("x_coord"), col("y_coord")
    return x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0))


def select_incidents_on_grid(tables: Tables) -> DataFrame:
    """Inner join incidents to the locations that have city grid coordinates."""
    return tables.incidents.join(
        tables.locations.where(has_grid_coordinates()), "location_id"
    )
