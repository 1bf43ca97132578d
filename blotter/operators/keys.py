"""Primary and foreign key checks.

Both sides of a key relationship are unioned and counted in one aggregation instead of being joined, so
hot keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from blotter.operators.cleaning import clean_key
from blotter.schema import Tables

# The rules a SQL database would enforce. The other rules are informational and do not fail validation.
CONSTRAINTS = (
    "incident_key_null",
    "incident_key_repeated",
    "location_id_null",
    "location_id_repeated",
    "location_missing",
)


class KeyViolation(ValueError):
    """Raised when the tables violate a primary or foreign key constraint."""


def count_key_violations(tables: Tables, feed: DataFrame | None = None) -> DataFrame:
    """Return one ``(rule_name, violations)`` row per rule, including load conflicts for a raw ``feed`` if given."""
    return _count_location_violations(tables).unionByName(
        _count_incident_violations(tables.incidents, feed)
    )


def require_valid_keys(tables: Tables) -> None:
    """Raise ``KeyViolation`` unless all ``CONSTRAINTS`` hold."""
    violations = {
        rule: count
        for rule, count in count_key_violations(tables).collect()
        if count and rule in CONSTRAINTS
    }
    if violations:
        raise KeyViolation(f"broken keys: {violations}")


def _sum_if(condition: Column, value: Column) -> Column:
    return coalesce(F.sum(when(condition, value)), lit(0))


def _unpivot_violations(counts: DataFrame, rules: dict[str, Column]) -> DataFrame:
    totals = counts.agg(*[count.alias(rule) for rule, count in rules.items()])
    return totals.unpivot([], list(rules), "rule_name", "violations")


def _count_location_violations(tables: Tables) -> DataFrame:
    all_keys = tables.locations.select(
        "location_id", lit(True).alias("defines")
    ).unionByName(tables.incidents.select("location_id", lit(False).alias("defines")))
    counts = all_keys.groupBy("location_id").agg(
        count_if("defines").alias("locations"),
        count_if(~col("defines")).alias("incidents"),
    )
    has_key = col("location_id").isNotNull()
    location_count = col("locations")
    incident_count = col("incidents")
    rules = {
        "location_id_null": _sum_if(~has_key, location_count),
        "location_id_repeated": count_if(has_key & (location_count > 1)),
        "location_missing": _sum_if(has_key & (location_count == 0), incident_count),
        "incident_unlocated": _sum_if(~has_key, incident_count),
        "location_unused": _sum_if(~has_key | (incident_count == 0), location_count),
        "location_shared": _sum_if(has_key & (incident_count > 1), location_count),
    }
    return _unpivot_violations(counts, rules)


def _count_incident_violations(
    incidents: DataFrame, feed: DataFrame | None
) -> DataFrame:
    has_key = col("incident_key").isNotNull()
    stored_count = col("stored")
    rules = {
        "incident_key_null": _sum_if(~has_key, stored_count),
        "incident_key_repeated": count_if(has_key & (stored_count > 1)),
    }
    if feed is None:
        return _unpivot_violations(
            incidents.groupBy("incident_key").agg(F.count("*").alias("stored")), rules
        )

    all_keys = incidents.select("incident_key").unionByName(
        clean_key(feed.select("incident_key", "feed_seq")), allowMissingColumns=True
    )
    # Group keyless feed records by feed_seq so that each counts once, even if it is redelivered.
    counts = all_keys.groupBy("incident_key", when(~has_key, col("feed_seq"))).agg(
        count_if(col("feed_seq").isNull()).alias("stored"),
        F.min("feed_seq").alias("first_seq"),
        F.max("feed_seq").alias("last_seq"),
    )
    is_published = col("first_seq").isNotNull()
    feed_rules = {
        "feed_key_null": count_if(~has_key & is_published),
        "feed_key_repeated": count_if(col("first_seq") < col("last_seq")),
        "feed_key_stored": count_if(is_published & (stored_count > 0)),
    }
    return _unpivot_violations(counts, rules | feed_rules)
