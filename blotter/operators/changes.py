"""Change tracking between the published feed and the stored incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from blotter.functions.columns import concat_matching_names
from blotter.operators.cleaning import clean_keyed_records
from blotter.operators.dedup import keep_last
from blotter.operators.modeling import join_tables
from blotter.operators.runs import (
    HOT_KEY_THRESHOLD,
    plan_hot_key_buckets,
    compute_value_runs,
)
from blotter.runtime import materialize
from blotter.schema import Tables

# A republished record counts as a correction only if one of these fields changes.
TRACKED_FIELDS = ("occur_date", "occur_time", "boro", "precinct", "loc_of_occur_desc")


def _stored_values(tables: Tables) -> DataFrame:
    stored = join_tables(tables).withColumn("precinct", col("precinct").cast("bigint"))
    return stored.select("incident_key", struct(*TRACKED_FIELDS).alias("tracked"))


def _published_values(feed: DataFrame) -> DataFrame:
    tracked = struct(*TRACKED_FIELDS).alias("tracked")
    return clean_keyed_records(feed).select(
        "incident_key", "feed_seq", "published_at", tracked
    )


def _build_revisions(tables: Tables, feed: DataFrame) -> DataFrame:
    """Return the latest ``tracked`` values per incident and quarter, with any previous values in ``before``."""
    releases = _published_values(feed).withColumn(
        "quarter_start", trunc(to_date("published_at"), "quarter")
    )
    # Deduplicate first so that each window partition has at most one row per release.
    latest = keep_last(releases, ["incident_key", "quarter_start"], ["feed_seq"])
    previous_values = lag("tracked").over(
        Window.partitionBy("incident_key").orderBy("quarter_start")
    )
    return (
        latest.withColumn("earlier", previous_values)
        .join(
            _stored_values(tables).withColumnRenamed("tracked", "stored"),
            "incident_key",
            "left",
        )
        .withColumn("before", coalesce("earlier", "stored"))
    )


def classify_quarterly_changes(tables: Tables, feed: DataFrame) -> DataFrame:
    """Classify each incident's latest record in each quarterly release as new, changed or unchanged.

    Each record is compared with the incident's previous release, falling back to the stored incident.
    """
    current = col("tracked")
    previous = col("before")
    change_flags = {
        name: previous.isNotNull() & ~current[name].eqNullSafe(previous[name])
        for name in TRACKED_FIELDS
    }
    change_kind = (
        when(previous.isNull(), "new")
        .when(current == previous, "unchanged")
        .otherwise("changed")
    )
    return _build_revisions(tables, feed).select(
        "quarter_start",
        "incident_key",
        "feed_seq",
        change_kind.alias("change_kind"),
        concat_matching_names(change_flags).alias("changed_fields"),
    )


def _reporting_year(values: Column) -> Column:
    """Return the year of occurrence, or null if the dashboard's default filters exclude the record."""
    return when(
        values["boro"].isNotNull() & values["loc_of_occur_desc"].isNotNull(),
        year(values["occur_date"]),
    )


def compute_yearly_restatements(tables: Tables, feed: DataFrame) -> DataFrame:
    """Compute each release's changes to the dashboard's yearly counts: ``added``, ``removed`` and the new total.

    The stored tables count as the first release, with a null ``quarter_start``. Each release has rows only
    for the years it affects.
    """
    new_year = _reporting_year(col("tracked"))
    old_year = _reporting_year(col("before"))
    revisions = _build_revisions(tables, feed).select(
        "quarter_start", new_year.alias("added"), old_year.alias("removed")
    )
    changes = revisions.unionByName(
        _stored_values(tables).select(new_year.alias("added")), allowMissingColumns=True
    )
    deltas = changes.where("NOT added <=> removed").unpivot(
        "quarter_start", ["added", "removed"], "step", "year"
    )
    totals = (
        deltas.where(col("year").isNotNull())
        .groupBy("year", "quarter_start")
        .agg(
            *[
                count_if(col("step") == change_kind).alias(change_kind)
                for change_kind in ("added", "removed")
            ]
        )
    )
    running_window = Window.partitionBy("year").orderBy("quarter_start")
    return totals.withColumn(
        "incident_count", F.sum(col("added") - col("removed")).over(running_window)
    )


def build_incident_history(
    tables: Tables, feed: DataFrame, busy_above: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each incident's tracked fields, using publication times as validity bounds.

    A stored incident is version 1 and has a null ``valid_from``. The current version has a null ``valid_to``.
    """
    published = materialize(_published_values(feed).distinct())
    records = _stored_values(tables).unionByName(published, allowMissingColumns=True)
    bucket_plan = plan_hot_key_buckets(
        published, "incident_key", "feed_seq", busy_above
    )
    return compute_value_runs(
        records, "incident_key", "feed_seq", "tracked", "published_at", bucket_plan
    ).select(
        "incident_key",
        col("run_no").alias("version_no"),
        col("since").alias("valid_from"),
        col("until").alias("valid_to"),
        "tracked.*",
    )
