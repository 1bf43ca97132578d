"""Build small test tables from dictionaries. Omitted columns default to null or a sequential value."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter import schema
from blotter.sources.tables import INPUT_SCHEMAS

BASE_TIMESTAMP = datetime.datetime(2024, 1, 1)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def _to_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, spark_schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def make_df_from_columns(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from per-column values, inferring the schema."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write input tables as Parquet in the layout the built-in queries expect, and return the directory."""
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, INPUT_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_raw_records(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create a raw incidents DataFrame, assigning ``seq`` in input order."""
    return make_df(
        spark,
        schema.RAW_INCIDENTS,
        ({"seq": seq} | record for seq, record in enumerate(records)),
    )


def make_feed(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create an incident feed DataFrame, assigning ``feed_seq`` in input order."""
    rows = (
        {"feed_seq": seq, "published_at": BASE_TIMESTAMP} | record
        for seq, record in enumerate(records)
    )
    return make_df(spark, schema.INCIDENT_FEED, rows)


def make_warehouse_tables(
    spark: SparkSession, incidents: Iterable[dict]
) -> schema.Tables:
    """Create the incidents and locations tables from one denormalized dictionary per incident."""
    rows = [
        {"incident_key": str(row_id), "location_id": row_id} | row
        for row_id, row in enumerate(incidents, 1)
    ]
    return schema.Tables(
        make_df(spark, schema.INCIDENTS, rows), make_df(spark, schema.LOCATIONS, rows)
    )


def make_page(page_no: int, body: list | str | None, **overrides: object) -> dict:
    """Build an API response row, defaulting to fetch 1 with a page size of two."""
    text = json.dumps(body) if isinstance(body, list) else body
    defaults = {
        "fetch_id": 1,
        "page_limit": 2,
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    return defaults | {"page_no": page_no, "body": text} | overrides


def make_responses(spark: SparkSession, pages: Iterable[dict]) -> DataFrame:
    """Create an API responses DataFrame, assigning ``response_id`` in input order."""
    return make_df(
        spark,
        schema.API_PAGES,
        ({"response_id": i} | row for i, row in enumerate(pages)),
    )


def make_valid_records(count: int, **overrides: str) -> list[dict]:
    """Build valid raw records with sequential keys starting at 0, spread over three years."""
    defaults = {
        "occur_time": "12:00:00",
        "boro": "QUEENS",
        "precinct": "103",
        "loc_of_occur_desc": "INSIDE",
    }
    return [
        defaults
        | {"incident_key": str(i), "occur_date": f"{2020 + i % 3}-06-15"}
        | overrides
        for i in range(count)
    ]
