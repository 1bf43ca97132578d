"""Predict whether an incident happened indoors, to impute missing values that exclude it from the dashboard.

The baseline is the indoor rate of the incident's location class. The description, month and time of day each
adjust the log-odds by how much their rate within that class differs from the baseline. Every rate is smoothed
towards its parent rate, so rare and unseen values have little or no effect. Training takes only a few grouped
counts and is deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    month,
    struct,
    when,
    xxhash64,
)

from blotter.models.holdout import TEST, TRAIN, filter_by_role, with_data_role
from blotter.operators.joins import join_salted
from blotter.runtime import materialize
from blotter.schema import Tables

# Smoothing strength per feature: the weight of the parent rate, as a pseudo-count of incidents.
PRIOR_WEIGHTS = {"description": 20, "month": 100, "daypart": 200}
CLASS_PRIOR_WEIGHT = 2


def predict_location_type(tables: Tables) -> DataFrame:
    """Return the data role, stored type, ``p_inside`` and ``predicted_type`` of each dated incident with a location."""
    label = col("loc_of_occur_desc")
    examples = with_data_role(
        materialize(_features(tables)), label.isin("Inside", "Outside")
    )
    features = ("class", *PRIOR_WEIGHTS)
    id_columns = ["incident_key", "data_role", "loc_of_occur_desc"]
    unpivoted_df = examples.unpivot(id_columns, features, "feature", "value").select(
        *id_columns, struct("feature", "value").alias("trait")
    )
    count_aggs = count("*").alias("seen"), count_if(label == "Inside").alias("inside")
    feature_counts = materialize(
        filter_by_role(unpivoted_df, TRAIN).groupBy("trait").agg(*count_aggs)
    )
    feature = col("trait.feature")
    total_count, inside_count = (
        feature_counts.where(feature == "class")
        .agg(F.sum("seen"), F.sum("inside"))
        .first()
    )
    overall_rate = ((inside_count or 0) + 1) / ((total_count or 0) + 2)

    # Salt the join: there may be as many descriptions as incidents, and one class may hold a third of the incidents.
    joined_df = join_salted(
        unpivoted_df, feature_counts, "trait", "incident_key", "left"
    )
    pivot_aggs = [
        F.max(when(feature == name, struct("seen", "inside"))).alias(name)
        for name in features
    ]
    examples = materialize(joined_df.groupBy(*id_columns).agg(*pivot_aggs))
    base_rate = _smoothed_rate("class", lit(overall_rate), CLASS_PRIOR_WEIGHT)
    logit_offsets = [
        _logit(_smoothed_rate(name, base_rate, weight)) - _logit(base_rate)
        for name, weight in PRIOR_WEIGHTS.items()
    ]
    p_inside = 1 / (1 + exp(-sum(logit_offsets, _logit(base_rate))))
    return examples.select(
        "incident_key", "data_role", label, p_inside.alias("p_inside")
    ).withColumn(
        "predicted_type", when(col("p_inside") >= 0.5, "Inside").otherwise("Outside")
    )


def holdout_error(predictions: DataFrame) -> float | None:
    """Return the mean squared error of ``p_inside`` on the test set, or None if it is empty."""
    is_inside = (col("loc_of_occur_desc") == "Inside").cast("int")
    return (
        filter_by_role(predictions, TEST)
        .agg(avg((col("p_inside") - is_inside) ** 2))
        .first()[0]
    )


def _features(tables: Tables) -> DataFrame:
    """Build features hashed together with the location class, keeping long descriptions out of downstream steps."""

    def hash_columns(*columns: Column) -> Column:
        return xxhash64(*[xxhash64(column) for column in columns])

    location_class = col("loc_classfctn_desc")
    location_features = tables.locations.select(
        "location_id",
        "loc_of_occur_desc",
        hash_columns(location_class).alias("class"),
        hash_columns(location_class, col("location_desc")).alias("description"),
    )
    dated_incidents = tables.incidents.where(col("occur_date").isNotNull()).join(
        location_features, "location_id"
    )
    return dated_incidents.select(
        "incident_key",
        "occur_date",
        "loc_of_occur_desc",
        "class",
        "description",
        hash_columns(col("class"), month("occur_date")).alias("month"),
        hash_columns(col("class"), floor(col("hour") / 3)).alias("daypart"),
    )


def _smoothed_rate(feature: str, prior: Column, prior_weight: int) -> Column:
    inside_count, total_count = (
        coalesce(f"{feature}.{name}", lit(0)) for name in ("inside", "seen")
    )
    return (inside_count + prior_weight * prior) / (total_count + prior_weight)


def _logit(rate: Column) -> Column:
    return log(rate / greatest(1 - rate, lit(1e-12)))
