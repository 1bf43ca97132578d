"""Read input tables and write job outputs as plain Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter import schema
from blotter.functions.columns import named
from blotter.runtime import repartition_small_scan
from blotter.sources.folders import Folder

INPUT_SCHEMAS = {
    "raw_incidents": schema.RAW_INCIDENTS,
    "api_pages": schema.API_PAGES,
    "csv_snapshots": schema.CSV_SNAPSHOTS,
    "incidents": schema.INCIDENTS,
    "locations": schema.LOCATIONS,
    "incident_feed": schema.INCIDENT_FEED,
    "selections": schema.SELECTIONS,
}

# Each row in these tables holds an entire page or file, so even a few megabytes are slow to parse on one core.
_DOCUMENT_TABLES = ("api_pages", "csv_snapshots")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(df) if name in _DOCUMENT_TABLES else df


def read_warehouse_tables(spark: SparkSession, data_dir: str) -> schema.Tables:
    """Read the incident and location tables from an input directory."""
    return schema.Tables(
        read_table(spark, data_dir, "incidents"),
        read_table(spark, data_dir, "locations"),
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    spark = df.sparkSession
    Folder(spark, path).require_only(
        f"{partition_by}=*" if partition_by else "part-*.parquet"
    )
    df.write.option("partitionOverwriteMode", "STATIC").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path).select(*map(named, df.columns))
