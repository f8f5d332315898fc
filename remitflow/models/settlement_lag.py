"""Predict how many business days a payment takes to settle.

Settlement lag is driven by the receiving bank, and the median minimises absolute error.
The provider's median lag is used when it has enough history, which also covers providers
whose bank is unknown. Otherwise the model falls back to the bank median, then the global median.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from remitflow import policy
from remitflow.analytics.banks import (
    build_lag_histogram,
    lag_percentile,
    settlement_lag,
)
from remitflow.functions.banking import institution_id
from remitflow.operators.accounts import attach_bank
from remitflow.operators.keyed import skew_safe_join

# Minimum sample size for a median at each level, from most to least specific.
_MIN_HISTORY = {"provider_npi": 30, "bank": 3, "everyone": 1}


def _with_levels(df: DataFrame, accounts: DataFrame) -> DataFrame:
    levels = {"bank": institution_id(col("routing_number")), "everyone": lit("*")}
    return attach_bank(df, accounts).withColumns(levels)


def train(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fit the model, returning `median_days` for each `level` and `value` with enough history."""
    counts = (
        payments.groupBy("provider_npi", settlement_lag().alias("lag"))
        .count()
        .dropna(subset="lag")
    )
    levels = (
        _with_levels(counts, accounts)
        .unpivot(["lag", "count"], list(_MIN_HISTORY), "level", "value")
        .dropna()
    )
    min_samples = coalesce(
        *(when(col("level") == level, size) for level, size in _MIN_HISTORY.items())
    )
    eligible = build_lag_histogram(levels, ["level", "value"]).where(
        col("payment_count") >= min_samples
    )
    return eligible.groupBy("level", "value").agg(
        lag_percentile(50).cast("double").alias("median_days")
    )


def predict(model: DataFrame, payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `predicted_days` to `payments`, defaulting to the settlement SLA when there is no history."""

    def get_medians(level: str) -> DataFrame:
        level_df = model.where(col("level") == level)
        return level_df.select(
            col("value").alias(level), col("median_days").alias(f"{level}_days")
        )

    providers = _with_levels(payments.select("provider_npi").distinct(), accounts)
    for level in ("provider_npi", "bank"):
        providers = skew_safe_join(providers, get_medians(level), [level])
    global_median = get_medians("everyone").agg(F.max("everyone_days")).scalar()
    days = coalesce(
        "provider_npi_days",
        "bank_days",
        global_median,
        lit(float(policy.SETTLEMENT_BUSINESS_DAYS)),
    )
    return skew_safe_join(
        payments,
        providers.select("provider_npi", days.alias("predicted_days")),
        ["provider_npi"],
    )


def quality(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row of metrics over observed lags: the MAE of the model and of a training-mean baseline."""
    lag = col("lag")
    eval_df = predictions.withColumns(
        {"lag": settlement_lag(), "mean": training.agg(avg(settlement_lag())).scalar()}
    )
    return eval_df.agg(
        count(lag).alias("known_lags"),
        avg(F.abs(col("predicted_days") - lag)).alias("mean_absolute_error"),
        avg(F.abs(col("mean") - lag)).alias("baseline_absolute_error"),
    )
