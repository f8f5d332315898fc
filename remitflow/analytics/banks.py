"""Rejection rates and settlement lag metrics for receiving banks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from remitflow import policy
from remitflow.functions.dates import business_days_between, month_start, week_start
from remitflow.functions.money import total
from remitflow.functions.states import has_status
from remitflow.operators.accounts import attach_bank
from remitflow.schemas import AMOUNT


def settlement_lag() -> Column:
    """Return business days from batch to settlement, or null unless the payment settled on or after its batch date."""
    has_valid_settlement = has_status(policy.SETTLED) & (
        col("settlement_date") >= col("payment_batch_date")
    )
    return when(
        has_valid_settlement,
        business_days_between("payment_batch_date", "settlement_date"),
    )


def build_lag_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `count`, inclusive cumulative count (`up_to`) and key total (`payment_count`) per key and `lag`.

    Lags are whole days, so the histogram stays small regardless of payment volume.
    """
    key_window = Window.partitionBy(*keys)
    histogram = counts.groupBy(*keys, "lag").agg(F.sum("count").alias("count"))
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(key_window.orderBy("lag")),
            "payment_count": F.sum("count").over(key_window),
        }
    )


def lag_percentile(percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank lag percentile over `build_lag_histogram` output."""
    return F.min(when(col("up_to") * 100 >= col("payment_count") * percent, col("lag")))


def compute_settlement_percentiles(
    payments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute exact settlement lag percentiles and the share settled within the SLA, per bank and month."""
    month = month_start("payment_batch_date").alias("month")
    lag = settlement_lag().alias("lag")
    per_provider = (
        payments.groupBy("provider_npi", month, lag).count().dropna(subset="lag")
    )
    on_time_count = F.sum(
        when(col("lag") <= policy.SETTLEMENT_BUSINESS_DAYS, col("count")).otherwise(0)
    )
    return (
        build_lag_histogram(
            attach_bank(per_provider, accounts), ["routing_number", "month"]
        )
        .groupBy("routing_number", "month", "payment_count")
        .agg(
            *(
                lag_percentile(percent).alias(f"p{percent}_days")
                for percent in (50, 90, 99)
            ),
            F.max("lag").alias("max_days"),
            (on_time_count / col("payment_count")).alias("on_time_share"),
        )
    )


def compute_rejection_rates(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the rejection rate and most common reason among settled or rejected payments, per bank and week."""
    is_rejected = has_status(policy.REJECTED)
    reason = col("reason")
    per_provider = (
        payments.where(has_status(policy.SETTLED, policy.REJECTED))
        .groupBy(
            "provider_npi",
            week_start("payment_batch_date").alias("week_start"),
            when(is_rejected, col("rejection_reason")).alias("reason"),
        )
        .agg(
            count("*").alias("answered"),
            count_if(is_rejected).alias("rejected"),
            total(AMOUNT, is_rejected).alias("amount"),
        )
    )
    per_reason = (
        attach_bank(per_provider, accounts)
        .groupBy("routing_number", "week_start", "reason")
        .agg(*(F.sum(name).alias(name) for name in ("answered", "rejected", "amount")))
    )
    manual_rejections = when(
        reason.isin(*policy.MANUAL_REJECTION_CODES), col("rejected")
    ).otherwise(0)
    return per_reason.groupBy("routing_number", "week_start").agg(
        F.sum("answered").alias("answered_count"),
        F.sum("rejected").alias("rejected_count"),
        F.sum(manual_rejections).alias("manual_count"),
        total("amount").alias("rejected_amount"),
        (F.sum("rejected") / F.sum("answered")).alias("rejection_rate"),
        min_by(reason, struct(reason.isNull(), -col("rejected"), reason)).alias(
            "top_reason"
        ),
    )
