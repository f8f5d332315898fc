"""Forecast daily payable claim volume per provider.

Most providers have too few claims to model individually, so trend and weekly seasonality are fitted
on the daily totals across all providers and then allocated by each provider's historical share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, lit, posexplode

from remitflow.functions.dates import calendar_days
from remitflow.operators.selection import adjudication_date, filter_payable
from remitflow.session import materialize

_DAYS_PER_WEEK = 7


def compute_daily_volumes(
    adjudications: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct payable `claims` per provider and `day` in a date range. Days with no claims are omitted."""
    in_period = (
        filter_payable(adjudications)
        .where(adjudication_date().between(start_date, end_date))
        .dropna(subset="provider_npi")
    )
    return in_period.groupBy("provider_npi", adjudication_date().alias("day")).agg(
        count_distinct("claim_id").alias("claims")
    )


def extrapolate(daily_totals: np.ndarray, horizon_days: int) -> np.ndarray:
    """Extrapolate full weeks of daily totals using a linear trend on weekly sums, split by weekday share."""
    weeks = daily_totals.reshape(-1, _DAYS_PER_WEEK)
    trend = np.polyfit(
        np.arange(len(weeks)), weeks.sum(axis=1), deg=min(1, len(weeks) - 1)
    )
    weekday_shares = weeks.sum(axis=0) / max(weeks.sum(), 1)
    week, weekday = np.divmod(
        len(daily_totals) + np.arange(horizon_days), _DAYS_PER_WEEK
    )
    return np.maximum(np.polyval(trend, week), 0) * weekday_shares[weekday]


def forecast(
    adjudications: DataFrame,
    start_date: date,
    history_weeks: int = 12,
    horizon_days: int = 14,
) -> DataFrame:
    """Return `forecast_claims` per provider and date from `start_date`, fitted on the preceding weeks.

    `baseline_claims`, the provider's historical daily mean, is included for comparison.
    """
    history_dates = calendar_days(
        start_date - timedelta(weeks=history_weeks), start_date - timedelta(days=1)
    )
    volumes = materialize(
        compute_daily_volumes(adjudications, history_dates[0], history_dates[-1])
    )
    claims_by_day = dict(volumes.groupBy("day").sum("claims").collect())
    daily_totals = np.array(
        [claims_by_day.get(day, 0) for day in history_dates], dtype=float
    )
    scale_factors = extrapolate(daily_totals, horizon_days) / max(daily_totals.sum(), 1)

    providers = volumes.groupBy("provider_npi").agg(
        F.sum("claims").alias("past_claims")
    )
    return providers.select(
        "*", posexplode(lit(scale_factors.tolist())).alias("ahead", "factor")
    ).select(
        "provider_npi",
        date_add(lit(start_date), "ahead").alias("forecast_date"),
        (col("past_claims") * col("factor")).alias("forecast_claims"),
        (col("past_claims") / len(history_dates)).alias("baseline_claims"),
    )


def quality(forecasts: DataFrame, actual_volumes: DataFrame) -> DataFrame:
    """Evaluate the forecast and baseline on squared error per provider-day and absolute error of daily totals."""
    actual = actual_volumes.withColumnRenamed("day", "forecast_date")
    error = col("predicted") - col("claims")
    return (
        forecasts.join(actual, ["provider_npi", "forecast_date"], "left")
        .fillna({"claims": 0})
        .unpivot(
            ["forecast_date", "claims"],
            ["forecast_claims", "baseline_claims"],
            "method",
            "predicted",
        )
        .groupBy("method", "forecast_date")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum(error**2).alias("squared"),
            F.abs(F.sum(error)).alias("missed"),
        )
        .groupBy("method")
        .agg(
            F.sum("claims").alias("actual_claims"),
            F.sum("squared").alias("squared_error"),
            F.sum("missed").alias("daily_total_error"),
        )
    )
