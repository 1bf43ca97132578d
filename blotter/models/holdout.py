"""Time-based train/test split of incidents, so that models are evaluated on a holdout year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def with_data_role(incidents: DataFrame, is_labelled: Column) -> DataFrame:
    """Add ``data_role``, splitting labelled incidents into test (their latest year) and train (earlier years)."""
    year = F.year("occur_date")
    test_year = incidents.where(is_labelled).agg(F.max(year)).first()[0]
    role = (
        when(is_labelled & (year == lit(test_year)), TEST)
        .when(is_labelled, TRAIN)
        .otherwise(UNLABELLED)
    )
    return incidents.withColumn("data_role", role)


def filter_by_role(df: DataFrame, role: str) -> DataFrame:
    """Return the rows with the given ``data_role``."""
    return df.where(col("data_role") == role)
