"""Read CSV files with differing schemas, mapping cells to fields using each file's own header.

Files in a directory are read by column position with Spark's CSV reader. That reader cannot load files stored in a
table as ``(file_id, file_name, content)`` rows, so those are parsed with regular expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from blotter.functions.columns import complex_literal, named
from blotter.functions.numbers import DECIMAL_NUMBER
from blotter.operators.joins import join_skewed_groups
from blotter.runtime import MaterializationScope
from blotter.schema import REQUIRED_FIELDS, SOURCE_FIELDS
from blotter.sources.snapshots import encode_other_fields

# Null placeholders written by spreadsheets and DataFrame libraries.
NULL_CELLS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers avoid backtracking and stack growth on long cells.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_REST_OF_CELL_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?<![^\n])(?! *+(?:\r?\n|\z)){_QUOTED_PATTERN}{_REST_OF_CELL_PATTERN}(?:,{_QUOTED_PATTERN}{_REST_OF_CELL_PATTERN})*+"
_CELL_AND_COMMA_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"

_TYPES_BY_WIDTH = ("bigint", "double", "string")


def _content_without_bom() -> Column:
    return ltrim("content", lit("\N{BYTE ORDER MARK}"))


def _split_cells(record: Column) -> Column:
    quoted_cells = regexp_extract_all(
        concat(record, lit(",")), lit(_CELL_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quoted_cells).otherwise(split(record, ","))


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(
        cell.startswith('"') & cell.endswith('"'), replace(inner, lit('""'), lit('"'))
    ).otherwise(cell)


def _parse_header(line: Column) -> Column:
    return transform(_split_cells(line), _unquote)


def _lowercase_names(names: Column) -> Column:
    return transform(names, lambda name: lower(name))


def _split_lines(files: DataFrame) -> DataFrame:
    """Return the ``header`` and ``lines`` for each ``file_id``, without splitting on quoted line breaks."""
    lines = files.select(
        "file_id",
        regexp_extract_all(_content_without_bom(), lit(_RECORD_PATTERN), 0).alias(
            "lines"
        ),
    )
    return lines.withColumn("header", _parse_header(get("lines", 0)))


def _split_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per record with ``file_id``, ``record_no``, ``passthrough_cols`` and still-quoted ``cells``."""
    records = lines.select(
        "file_id", *passthrough_cols, posexplode_outer("lines").alias("line_no", "line")
    )
    return records.where(col("line_no") > 0).select(
        "file_id",
        (col("line_no") - 1).alias("record_no"),
        *passthrough_cols,
        _split_cells(col("line")).alias("cells"),
    )


def _nullify_placeholders(records: DataFrame, names: Sequence[str]) -> DataFrame:
    placeholders = [lit(text) for text in NULL_CELLS]
    return records.withColumns(
        {name: when(~named(name).isin(placeholders), named(name)) for name in names}
    )


def _parse_cells(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unquote the named columns and replace ``NULL_CELLS`` placeholders with null."""
    return _nullify_placeholders(
        records.withColumns({name: _unquote(named(name)) for name in names}), names
    )


def _with_column_positions(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Uppercase each file's ``header`` and add ``places``: the index of each named column, or -1 if absent."""
    upper_names = complex_literal([name.upper() for name in names], "array<string>")
    positions = transform(
        upper_names, lambda name: array_position("header", name).cast("int") - 1
    )
    return files.withColumn(
        "header", transform("header", lambda name: upper(name))
    ).withColumn("places", positions)


def _map_cells_to_columns(
    records: DataFrame, names: Sequence[str], other_cells: Column | None
) -> DataFrame:
    fields = [
        expr(f"get(cells, places[{index}])").alias(name)
        for index, name in enumerate(names)
    ]
    if other_cells is not None:
        fields.append(
            encode_other_fields(
                col("header"), other_cells, [name.upper() for name in names]
            )
        )
    return records.select("file_id", "record_no", *fields)


def file_records(
    files: DataFrame, extras: Sequence[str] = (), with_others: bool = False
) -> DataFrame:
    """Parse files into one row per record with ``file_id``, 0-based ``record_no``, source fields and ``extras``.

    Header matching is case-insensitive. Absent columns, cells missing from a short record and ``NULL_CELLS`` are null.
    ``with_others`` adds a single overflow column for all remaining cells.
    """
    names = (*SOURCE_FIELDS, *extras)
    records = _split_records(
        _with_column_positions(_split_lines(files), names), "header", "places"
    )
    return _parse_cells(
        _map_cells_to_columns(
            records, names, transform("cells", _unquote) if with_others else None
        ),
        names,
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``missing_fields`` (absent required fields) and ``has_records`` flag."""
    header_line = regexp_extract(_content_without_bom(), _RECORD_PATTERN, 0)
    whitespace = lit(" \r\n")
    has_records = octet_length(
        btrim(_content_without_bom(), whitespace)
    ) > octet_length(btrim(header_line, whitespace))
    missing = array_except(
        complex_literal(REQUIRED_FIELDS, "array<string>"),
        _lowercase_names(_parse_header(header_line)),
    )
    return files.withColumns(
        {
            "header": _parse_header(header_line),
            "missing_fields": missing,
            "has_records": has_records,
        }
    )


def read_folder_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``with_header`` columns for every file under ``path``, regardless of name or compression.

    ``file_id`` is the file path, so path order is treated as arrival order. As usual in Spark, empty files and
    files whose names start with a dot or an underscore are skipped.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_name").alias("file_name"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        when(trim("value") != "", col("value")).alias("line"),
    )
    first_line = min_by("line", when(col("line").isNotNull(), col("place")))
    files = lines.groupBy("file_id", "file_name").agg(
        coalesce(first_line, lit("")).alias("content"), count("line").alias("lines")
    )
    return (
        with_header(files)
        .withColumn("has_records", col("lines") > 1)
        .drop("content", "lines")
    )


def folder_records(
    path: str,
    headers: DataFrame,
    steps: MaterializationScope,
    extras: Sequence[str] = (),
    with_others: bool = False,
) -> DataFrame:
    """Parse the files under ``path`` like ``file_records``, skipping files that lack a required field.

    ``headers`` is the materialized output of ``read_folder_headers``. Files are streamed record by record into a
    Parquet table in ``steps``, so they can be any size and downstream work runs in parallel. In files with CRLF
    line endings, line breaks inside quoted cells are normalized to LF.
    """
    has_required_fields = size("missing_fields") == 0
    num_columns = (
        headers.where(has_required_fields).agg(F.max(size("header"))).first()[0] or 1
    )
    # Safe to collect: the driver already holds at least this many paths to plan the scan.
    rejected_paths = [
        file_id
        for (file_id,) in headers.where(~has_required_fields)
        .select("file_id")
        .collect()
    ]
    columns = [f"cell_{index}" for index in range(num_columns)]
    reader = headers.sparkSession.read.schema(
        ", ".join(f"{name} string" for name in columns)
    )
    raw_df = reader.csv(path, escape='"', multiLine=True, recursiveFileLookup=True)

    file_id = col("_metadata.file_path")
    is_blank = (trim(columns[0]) == "") & (size(array_compact(array(*columns))) == 1)
    lines = raw_df.where(~file_id.isin(rejected_paths)).where(
        ~is_blank.eqNullSafe(True)
    )
    row_id = monotonically_increasing_id().alias("place")
    cells = steps.store(
        lines.select(file_id.alias("file_id"), row_id, array(*columns).alias("cells"))
    )

    names = (*SOURCE_FIELDS, *extras)
    file_stats = cells.groupBy("file_id").agg(
        F.min("place").alias("header_place"), count("*").alias("lines")
    )
    layouts = steps.store(
        _with_column_positions(
            file_stats.join(headers.select("file_id", "header"), "file_id"), names
        )
    )
    numbered_df = join_skewed_groups(cells, layouts, ["file_id"], "lines").withColumn(
        "record_no", col("place") - col("header_place") - 1
    )
    records = _map_cells_to_columns(
        numbered_df.where(col("record_no") >= 0),
        names,
        col("cells") if with_others else None,
    )
    return _nullify_placeholders(records, names)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) and count nulls for each column of each file.

    An integer column with missing values is widened to double, as in pandas.
    """
    exploded_df = _split_records(_split_lines(files), "header").select(
        "file_id", "cells", posexplode_outer("header").alias("column_no", "column_name")
    )
    cell = col("cell")
    cells = _parse_cells(
        exploded_df.withColumn("cell", get("cells", col("column_no"))), ["cell"]
    )
    type_index = (
        when(cell.rlike(r"^\s*+[+-]?[0-9]{1,18}\s*+\z"), 0)
        .when(cell.isNull() | cell.rlike(rf"^\s*+{DECIMAL_NUMBER}\s*+\z"), 1)
        .otherwise(2)
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        get(complex_literal(_TYPES_BY_WIDTH, "array<string>"), F.max(type_index)).alias(
            "inferred_type"
        ),
        count("*").alias("record_count"),
        count_if(cell.isNull()).alias("null_count"),
    )
