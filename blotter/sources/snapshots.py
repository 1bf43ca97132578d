"""Read and write CSV snapshots: directories of part files that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit, nullif, to_json, upper, zip_with
from pyspark.sql.types import StructType

from blotter.functions.text import recode
from blotter.sources.folders import Folder

# Headers are uppercase, except for these two.
MIXED_CASE_HEADERS = {"LATITUDE": "Latitude", "LONGITUDE": "Longitude"}

# Cells may contain line breaks, which makes files unsplittable, so cap each file at a size suited to one task.
RECORDS_PER_FILE = 1_000_000

# Source field names are unbounded. The most frequent get their own columns; the rest share an overflow column.
MOST_EXTRA_COLUMNS = 1000
OTHER_FIELDS = "_OTHER_FIELDS"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def header_of(name: str) -> str:
    """Return the snapshot header for a column name or JSON key."""
    return MIXED_CASE_HEADERS.get(name.upper(), name.upper())


def header_column(name: Column) -> Column:
    """Apply the ``header_of`` mapping to a column of names."""
    return recode(upper(name), MIXED_CASE_HEADERS)


def select_most_frequent_names(occurrences: DataFrame) -> tuple[list[str], bool]:
    """Return the ``MOST_EXTRA_COLUMNS`` most frequent ``name`` values, sorted by name, and whether any were omitted."""
    top_counts = (
        occurrences.groupBy("name")
        .count()
        .orderBy(desc("count"), "name")
        .take(MOST_EXTRA_COLUMNS + 1)
    )
    return (
        sorted(name for name, _ in top_counts[:MOST_EXTRA_COLUMNS]),
        len(top_counts) > MOST_EXTRA_COLUMNS,
    )


def encode_other_fields(
    names: Column, values: Column, mapped_names: Iterable[str]
) -> Column:
    """Encode non-null fields not in ``mapped_names`` as a JSON array of ``[name, value]`` pairs, or null if none."""
    pairs = zip_with(names, values, lambda name, value: array(name, value))
    unmapped_pairs = F.filter(
        pairs, lambda pair: ~pair[0].isin(*mapped_names) & pair[1].isNotNull()
    )
    return nullif(to_json(unmapped_pairs), lit("[]")).alias(OTHER_FIELDS)


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot at ``path`` and read it back with the same schema.

    Part files are numbered in the order of ``rows``. The round trip is lossless except that empty strings become null.
    """
    spark = rows.sparkSession
    Folder(spark, path).require_only("part-*.csv")
    writer = rows.toDF(*map(header_of, rows.columns)).write.mode("overwrite")
    writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)
    return read_snapshot(spark, path, rows.schema)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a snapshot whose files share the same column layout.

    Columns are matched to ``schema`` by position. Without a schema, they are read as strings with lowercase names.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.csv(path)
    return df.toDF(*[header.lower() for header in df.columns])
