"""Schemas and column groups for the input and warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, MOMENT = DateType(), TimestampNTZType()

# Source record fields, in the publisher's order. All arrive as strings.
SOURCE_FIELDS = (
    "incident_key",
    "occur_date",
    "occur_time",
    "boro",
    "loc_of_occur_desc",
    "precinct",
    "jurisdiction_code",
    "loc_classfctn_desc",
    "location_desc",
    "x_coord_cd",
    "y_coord_cd",
    "latitude",
    "longitude",
)
REQUIRED_FIELDS = ("incident_key", "occur_date", "occur_time")
COORDINATE_FIELDS = ("x_coord_cd", "y_coord_cd", "latitude", "longitude")
PARSED_FIELDS = ("occur_date", "occur_time", "precinct", *COORDINATE_FIELDS)
TEXT_FIELDS = tuple(name for name in SOURCE_FIELDS if name not in PARSED_FIELDS)
CALENDAR_FIELDS = ("year", "month", "month_name", "day_of_week", "hour")

# Partition column of a stored incident table. Unlike the stored ``year``, it always matches the date.
YEAR_PARTITION = "occur_year"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_FIELDS = dict.fromkeys(SOURCE_FIELDS, TEXT)

RAW_INCIDENTS = _table(seq=LONG, **_RAW_FIELDS)
INCIDENT_FEED = _table(feed_seq=LONG, published_at=MOMENT, **_RAW_FIELDS)
API_PAGES = _table(
    response_id=LONG,
    fetch_id=LONG,
    page_no=INT,
    page_limit=INT,
    fetched_at=MOMENT,
    http_status=INT,
    body=TEXT,
)
CSV_SNAPSHOTS = _table(file_id=LONG, file_name=TEXT, content=TEXT)
SELECTIONS = _table(
    selection_id=LONG, year_from=INT, year_to=INT, boro=TEXT, location_label=TEXT
)
INCIDENTS = _table(
    incident_key=TEXT,
    occur_date=DATE,
    occur_time=TEXT,
    location_id=LONG,
    year=INT,
    month=INT,
    month_name=TEXT,
    day_of_week=TEXT,
    hour=INT,
)
LOCATIONS = _table(
    location_id=LONG,
    boro=TEXT,
    precinct=INT,
    jurisdiction_code=INT,
    loc_of_occur_desc=TEXT,
    loc_classfctn_desc=TEXT,
    location_desc=TEXT,
    x_coord=INT,
    y_coord=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
PLACE_COLUMNS = tuple(name for name in LOCATIONS.names if name != "location_id")


class Tables(NamedTuple):
    """The two warehouse tables. ``locations`` has about one row per incident, so it is not a small lookup table."""

    incidents: DataFrame
    locations: DataFrame
