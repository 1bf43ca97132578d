"""Forecast each borough's monthly incident counts as a yearly level times a seasonal share.

All historical years contribute, with exponentially decaying weights. Candidate models differ in level decay,
seasonal decay and trend damping; one is the seasonal naive forecast. Each candidate is backtested on the years
before the forecast, and the result is a weighted ensemble that strongly favours candidates with low error.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from blotter.runtime import materialize

# Decay is a year's weight relative to the following year; strength is the fraction of the trend extrapolated.
DECAYS = (0.0, 0.3, 0.6, 0.9)
TREND_STRENGTHS = (0.0, 0.5, 1.0)
TREND_DECAY = 0.85
BACK_TEST_DECAY = 0.6

# A candidate's ensemble weight is inversely proportional to its backtest error raised to this power.
ERROR_WEIGHT_EXPONENT = 12

_RESULT_SCHEMA = (
    "boro string, year int, month int, actual_count bigint, forecast_count double"
)


def forecast_months(incidents: DataFrame) -> DataFrame:
    """Forecast 24 months per borough: the latest year, backtested from earlier years, and the following year."""
    month_no = year("occur_date") * 12 + month("occur_date") - 1
    valid_df = incidents.where("occur_date IS NOT NULL AND boro IS NOT NULL")
    monthly_counts = materialize(
        valid_df.groupBy("boro", month_no.alias("month_no")).agg(
            count("*").alias("incidents")
        )
    )
    last_month_no = monthly_counts.agg(F.max("month_no")).first()[0] or 0
    last_year = last_month_no // 12

    def forecast_borough(series: pa.Table) -> pa.Table:
        """Forecast one borough. The group has one row per month, so its size is bounded by the date range."""
        months = series["month_no"].to_numpy()
        counts = series["incidents"].to_numpy()
        actuals = (
            _build_monthly_count_matrix(months, counts, last_year * 12 + 11)[-1]
            .astype(int)
            .tolist()
        )
        forecasts = [
            _forecast_next_year(_build_monthly_count_matrix(months, counts, end))
            for end in (last_year * 12 - 1, last_month_no)
        ]
        return pa.table(
            {
                "boro": pa.repeat(series["boro"][0], 24),
                "year": np.repeat(np.int32([last_year, last_year + 1]), 12),
                "month": np.tile(np.arange(1, 13, dtype=np.int32), 2),
                "actual_count": actuals + [None] * 12,
                "forecast_count": np.concatenate(forecasts),
            }
        )

    return monthly_counts.groupBy("boro").applyInArrow(forecast_borough, _RESULT_SCHEMA)


def _build_monthly_count_matrix(
    months: np.ndarray, counts: np.ndarray, end_month: int
) -> np.ndarray:
    """Pivot counts to one row per 12-month period through ``end_month``, oldest first, by calendar month."""
    months, counts = months[months <= end_month], counts[months <= end_month]
    years_back = (end_month - months) // 12
    matrix = np.zeros((years_back.max(initial=0) + 1, 12))
    matrix[years_back, months % 12] = counts
    return matrix[::-1]


def _forecast_next_year(history: np.ndarray) -> np.ndarray:
    season_decay, level_decay, trend_strength = np.array(
        list(product(DECAYS, DECAYS, TREND_STRENGTHS))
    ).T[:, :, None]
    season_sums = level_sums = trend_sums = 0
    errors = np.zeros(len(trend_strength))
    forecasts = history[0]
    for t, monthly_counts in enumerate(history, -len(history)):
        errors = BACK_TEST_DECAY * errors + np.abs(forecasts - monthly_counts).sum(
            axis=-1
        )
        total = monthly_counts.sum()
        season_sums = season_decay * season_sums + monthly_counts
        level_sums = level_decay * level_sums + [1, t, total]
        trend_sums = TREND_DECAY * trend_sums + np.array(
            [1, t, total, t * t, t * total]
        )

        _, mean_t, mean_total, mean_t_squared, mean_product = trend_sums / trend_sums[0]
        slope = (mean_product - mean_t * mean_total) / max(
            mean_t_squared - mean_t**2, 1e-6
        )
        _, level_t, level = (level_sums / level_sums[:, :1]).T[:, :, None]
        next_total = np.maximum(level + trend_strength * slope * (t + 1 - level_t), 0)
        forecasts = (
            next_total
            * (season_sums + 1e-9)
            / (season_sums + 1e-9).sum(axis=1, keepdims=True)
        )
    return np.average(
        forecasts,
        axis=0,
        weights=((errors.min() + 1e-6) / (errors + 1e-6)) ** ERROR_WEIGHT_EXPONENT,
    )
