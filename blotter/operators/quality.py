"""Data quality checks on raw records: values that cleaning nulls out, rows it drops and the resulting data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    split,
    when,
)

from blotter.functions import dates, numbers
from blotter.functions.columns import create_label_table, concat_matching_names
from blotter.functions.text import is_placeholder, tidy_or_null
from blotter.operators import cleaning
from blotter.operators.joins import join_skewed_groups
from blotter.runtime import materialize
from blotter.schema import COORDINATE_FIELDS, PARSED_FIELDS, SOURCE_FIELDS

# Maps each validation failure reason to the field that caused it.
REASON_FIELDS = {
    "missing_key": "incident_key",
    "repeated_key": "incident_key",
    "bad_date": "occur_date",
    "bad_time": "occur_time",
    **{f"bad_{name}": name for name in ("precinct", *COORDINATE_FIELDS)},
}


def _is_unparseable(field: str, raw_value: Column) -> Column:
    """Check whether cleaning parses ``raw_value`` to null. ``field`` must be one of the parsed fields."""
    if field == "occur_date":
        return dates.parse_date(raw_value).isNull()
    if field == "occur_time":
        return dates.parse_time(raw_value).isNull()
    number = numbers.parse_number(raw_value)
    return (numbers.whole_number(number) if field == "precinct" else number).isNull()


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each source field: null, placeholder, unparseable, usable and distinct counts, plus maximum length.

    Values are grouped and counted first, so each distinct string is parsed only once.
    """
    field, value = col("field_name"), col("value")
    value_counts = (
        records.unpivot([], list(SOURCE_FIELDS), "field_name", "value")
        .groupBy("field_name", "value")
        .count()
    )
    category = when(value.isNull(), "null").when(is_placeholder(value), "placeholder")
    for field_names in (
        ["occur_date"],
        ["occur_time"],
        ["precinct"],
        COORDINATE_FIELDS,
    ):
        category = category.when(
            field.isin(*field_names) & _is_unparseable(field_names[0], value),
            "unparseable",
        )
    all_fields_df = create_label_table(
        records.sparkSession, "field_name", SOURCE_FIELDS
    )
    classified_df = value_counts.withColumn(
        "kind", category.otherwise("usable")
    ).unionByName(all_fields_df, allowMissingColumns=True)
    return classified_df.groupBy("field_name").agg(
        *[
            F.sum(when(col("kind") == name, col("count")).otherwise(0)).alias(
                f"{name}_count"
            )
            for name in ("null", "placeholder", "unparseable", "usable")
        ],
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Annotate raw records with their ``clean_key`` and the ``reasons`` why cleaning would alter them.

    ``reasons`` is an array of ``REASON_FIELDS`` keys, empty for a valid record. The first occurrence of each key
    is joined back on ``seq``, which, unlike the key, is unique.
    """
    keyed_df = records.withColumn("clean_key", tidy_or_null(col("incident_key")))
    first_occurrences = (
        keyed_df.groupBy("clean_key")
        .agg(F.min("seq").alias("seq"))
        .select("seq", lit(True).alias("is_first"))
    )
    has_key = col("clean_key").isNotNull()
    error_conditions = {
        "missing_key": ~has_key,
        "repeated_key": has_key & col("is_first").isNull(),
    }
    for reason, field in REASON_FIELDS.items():
        if field in ("occur_date", "occur_time"):
            error_conditions[reason] = _is_unparseable(field, col(field))
        elif field in PARSED_FIELDS:
            error_conditions[reason] = _is_unparseable(
                field, col(field)
            ) & ~is_placeholder(col(field))
    reasons = array_remove(split(concat_matching_names(error_conditions), ","), "")
    return (
        keyed_df.join(first_occurrences, "seq", "left")
        .withColumn("reasons", reasons)
        .drop("is_first")
    )


def explode_validation_errors(validated_df: DataFrame) -> DataFrame:
    """Return one row per record and validation failure reason, with the raw value that failed."""
    reason = col("reason")
    raw_value = coalesce(
        *[when(reason == name, col(field)) for name, field in REASON_FIELDS.items()]
    )
    return (
        validated_df.withColumn("reason", explode("reasons"))
        .select("seq", "reason", "clean_key", raw_value.alias("raw_value"))
        .withColumnRenamed("clean_key", "incident_key")
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """For each duplicate key, count its distinct cleaned records and list the conflicting fields.

    Duplicates are detected from the key column alone, so that only their records are cleaned and compared.
    """
    keyed_df = cleaning.clean_key(records)
    key_stats = keyed_df.groupBy("incident_key").agg(
        count("incident_key").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    duplicate_keys = materialize(key_stats.where(col("row_count") > 1))
    duplicate_records = join_skewed_groups(
        keyed_df.drop("seq"), duplicate_keys, ["incident_key"], "row_count"
    )
    variants = cleaning.clean_fields(
        duplicate_records, skip=["incident_key"]
    ).distinct()
    conflict_conditions = {
        name: expr(f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in SOURCE_FIELDS
        if name != "incident_key"
    }
    return variants.groupBy(*key_stats.columns).agg(
        count("*").alias("variant_count"),
        concat_matching_names(conflict_conditions).alias("conflicting_fields"),
    )
