"""Parse records from paginated JSON API responses.

A response is valid when its status is 200 and its body is a single complete JSON array of objects.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    explode_outer,
    forall,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    posexplode,
    posexplode_outer,
    regexp_replace,
    reverse,
    transform,
    when,
    xxhash64,
)

from blotter.functions.columns import named, quote_identifier
from blotter.schema import SOURCE_FIELDS
from blotter.sources.snapshots import header_column, header_of, encode_other_fields

HTTP_OK = 200

# Mappings from JSON key to output column name.
SOURCE_COLUMNS = {name: name for name in SOURCE_FIELDS}
KEY_COLUMN = {"incident_key": "incident_key"}

# ``from_json`` round-trips numbers through a double, which can change their formatting and value. In bodies that may
# be affected, every number is first quoted and prefixed with this sentinel, which is stripped after parsing.
_NUMBER_SENTINEL = "number-7c1f4e0ab35d4a69-"
_LOSSY_NUMBER_PATTERN = r'"\s*+:\s*+(?:-?[0-9]++[.eE]|-0|\[)'
_BEFORE_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"0-9]++)*+)'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_responses(
    responses: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``records`` column with the parsed objects of each valid response, or null for an invalid one.

    Each record is a struct of the given ``columns``, or a map of all its keys if ``columns`` is omitted. Read the
    values with ``explode_records`` or ``explode_map_records``, which return non-string values as JSON text.
    """
    key, column = next(iter((columns or SOURCE_COLUMNS).items()))
    # ``from_json`` stops after the first value and ignores trailing text. To detect malformed bodies, append a
    # sentinel page containing the body's hash, which the parser only reaches intact if the body is well-formed.
    body_hash = xxhash64("body").cast("string")
    escaped_body = regexp_replace(
        "body", _BEFORE_NUMBER_PATTERN + _NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    lossless_body = when(
        col("body").rlike(_LOSSY_NUMBER_PATTERN), escaped_body
    ).otherwise(col("body"))
    body = when(col("http_status") == HTTP_OK, lossless_body)
    envelope = concat(
        lit('{"pages":['),
        body,
        lit(f',[{{{json.dumps(key)}:"'),
        body_hash,
        lit('"}]]}'),
    )
    parsed = from_json(
        envelope,
        f"pages {_build_pages_schema(columns)}, damage string",
        _STRICT_JSON_OPTIONS,
    )

    pages = col("records.pages").cast(_build_pages_schema(columns and columns.values()))
    records = get(pages, 0)
    is_well_formed = col("records.damage").isNull() & (
        get(get(pages, 1), 0)[column] == body_hash
    )
    all_objects = forall(records, lambda record: record.isNotNull())
    return responses.withColumn("records", parsed).withColumn(
        "records", when(is_well_formed & all_objects, records)
    )


def _build_pages_schema(names: Iterable[str] | None) -> str:
    record_type = (
        f"struct<{', '.join(f'{quote_identifier(name)}: string' for name in names)}>"
        if names
        else "map<string, string>"
    )
    return f"array<array<{record_type}>>"


def explode_records(
    parsed_df: DataFrame, passthrough_cols: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode responses parsed into structs to one row per record: ``passthrough_cols``, ``record_no`` and its fields.

    With ``keep_empty``, a response without records produces one row with a null ``record_no``.
    """
    # A non-outer ``explode`` would add a filter that parses each body again.
    exploded_df = parsed_df.select(
        *passthrough_cols, posexplode_outer("records").alias("record_no", "record")
    )
    names = exploded_df.schema["record"].dataType.names
    values = [_strip_number_sentinel(col("record")[name]).alias(name) for name in names]
    return exploded_df.where(lit(keep_empty) | col("record_no").isNotNull()).select(
        *passthrough_cols, "record_no", *values
    )


def explode_map_records(
    parsed_df: DataFrame,
    passthrough_cols: Sequence[str],
    columns: Mapping[str, str],
    with_others: bool = False,
) -> DataFrame:
    """Explode responses parsed into maps, like ``explode_records``.

    ``with_others`` adds an overflow column for the keys not in ``columns``.
    """
    exploded_df = parsed_df.select(
        *passthrough_cols, posexplode("records").alias("record_no", "record")
    )
    keys, values = col("keys"), col("values")
    fields = [
        get(values, array_position(keys, key).cast("int") - 1).alias(name)
        for key, name in columns.items()
    ]
    if with_others:
        fields.append(
            encode_other_fields(
                keys, transform(values, _strip_number_sentinel), columns
            )
        )
    projected_df = exploded_df.select(
        *passthrough_cols, "record_no", *_reverse_entries()
    ).select(*passthrough_cols, "record_no", *fields)
    return projected_df.withColumns(
        {name: _strip_number_sentinel(named(name)) for name in columns.values()}
    )


def _reverse_entries() -> tuple[Column, Column]:
    """Reverse the keys and values of ``record`` so a duplicate key resolves to its last value, as in JSON parsers."""
    return reverse(map_keys("record")).alias("keys"), reverse(
        map_values("record")
    ).alias("values")


def _strip_number_sentinel(value: Column) -> Column:
    stripped = regexp_replace(
        value, f'^{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"', "$1"
    )
    return when(value.contains(_NUMBER_SENTINEL), stripped).otherwise(value)


def profile_json_keys(responses: DataFrame) -> DataFrame:
    """Return each top-level key in the valid responses with its snapshot header, record count and non-null count."""
    records = parse_responses(responses).select(
        explode_outer("records").alias("record")
    )
    reversed_entries = records.select(*_reverse_entries())
    key = col("source_key")
    position = col("place")
    key_counts = (
        reversed_entries.select(
            "*", posexplode_outer("keys").alias("place", "source_key")
        )
        .where(array_position("keys", key) == position + 1)
        .groupBy(key)
        .agg(
            F.count("*").alias("record_count"),
            F.count(get("values", position)).alias("filled_count"),
        )
    )
    return key_counts.select(
        key, header_column(key).alias("column_name"), "record_count", "filled_count"
    )


def map_keys_to_columns(keys: Iterable[str], reserved: Iterable[str]) -> dict[str, str]:
    """Map each source field and extra JSON key to a unique column name.

    Extra keys use their snapshot header, with a numeric suffix if needed to avoid a name collision.
    """
    columns = dict(SOURCE_COLUMNS)
    used_names = {name.lower() for name in (*SOURCE_FIELDS, *reserved)} | {""}
    for key in sorted(set(keys) - set(SOURCE_FIELDS)):
        candidates = (
            header_of(key) + (f"_{suffix}" if suffix > 1 else "") for suffix in count(1)
        )
        columns[key] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(columns[key].lower())
    return columns
