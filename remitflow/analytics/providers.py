"""Provider scorecards, rankings and payment spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, try_divide, unix_date

from remitflow import policy
from remitflow.functions.dates import month_start
from remitflow.functions.findings import fraction_where
from remitflow.functions.money import coalesce_to_zero, total
from remitflow.functions.states import has_status, is_denied, is_live
from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.ordered import with_row_number, with_window_columns
from remitflow.operators.versions import get_latest_decisions
from remitflow.schemas import AMOUNT, DOLLAR_TOTAL
from remitflow.session import materialize


def compute_median_payments(payments: DataFrame) -> DataFrame:
    """Compute each provider's exact median (the lower median for even counts) without collecting its amounts."""
    amount_counts = payments.groupBy("provider_npi", AMOUNT).count()
    cumulative_counts = with_window_columns(
        amount_counts,
        ["provider_npi"],
        [AMOUNT],
        totals={"up_to": col("count")},
        sized_by=payments,
    )
    provider_counts = payments.groupBy("provider_npi").agg(count("*").alias("size"))
    upper_half = skew_safe_join(
        cumulative_counts, provider_counts, ["provider_npi"], "inner"
    ).where(col("up_to") * 2 >= col("size"))
    return upper_half.groupBy("provider_npi").agg(F.min(AMOUNT).alias("median_payment"))


def build_scorecards(adjudications: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per provider with claim, denial, revision, payment and rejection metrics."""
    claim_metrics = (
        get_latest_decisions(adjudications)
        .dropna(subset="provider_npi")
        .groupBy("provider_npi")
        .agg(
            count("*").alias("claim_count"),
            fraction_where(is_denied()).alias("denial_rate"),
            fraction_where(col("version_count") > 1).alias("revised_rate"),
        )
    )
    payment_metrics = payments.groupBy("provider_npi").agg(
        count("*").alias("payment_count"),
        total(AMOUNT, is_live()).alias("paid_amount"),
        fraction_where(has_status(policy.REJECTED)).alias("rejection_rate"),
    )
    scorecards = claim_metrics.join(
        payment_metrics.join(compute_median_payments(payments), "provider_npi"),
        "provider_npi",
        "full",
    )
    return scorecards.withColumns(
        coalesce_to_zero("claim_count", "payment_count", "paid_amount")
    )


def get_top_providers_by_month(payments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's `top_n` providers by paid amount, with their share and overall rank in the previous month."""
    monthly = materialize(
        payments.where(is_live())
        .groupBy(month_start("payment_batch_date").alias("month"), "provider_npi")
        .agg(total(AMOUNT).alias("paid_amount"))
    )
    ranked = with_row_number(
        monthly, ["month"], [-col("paid_amount"), "provider_npi"], "provider_rank"
    )
    month_totals = monthly.groupBy("month").agg(
        F.sum("paid_amount").cast("double").alias("month_total")
    )
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "provider_npi",
        col("provider_rank").alias("previous_rank"),
    )
    return (
        ranked.where(col("provider_rank") <= top_n)
        .join(month_totals, "month")
        .join(previous_ranks, ["month", "provider_npi"], "left")
        .withColumn("month_share", try_divide("paid_amount", "month_total"))
        .select(
            "month",
            "provider_rank",
            "provider_npi",
            "paid_amount",
            "month_share",
            "previous_rank",
        )
    )


def detect_payment_spikes(
    payments: DataFrame, lookback_days: int = 28, min_days: int = 5, factor: int = 5
) -> DataFrame:
    """Return days on which a provider's total exceeds `factor` times its trailing average over days with payments."""
    provider_window = Window.partitionBy("provider_npi").orderBy(
        unix_date("payment_batch_date")
    )
    lookback_window = provider_window.rangeBetween(-lookback_days, -1)
    history_days = col("history_days")
    history_amount = col("history_amount")
    scaled_day_amount = col("day_amount") * history_days
    return (
        payments.groupBy("provider_npi", "payment_batch_date")
        .agg(total(AMOUNT).alias("day_amount"))
        .withColumns(
            {
                "history_days": count("*").over(lookback_window),
                "history_amount": F.sum("day_amount")
                .over(lookback_window)
                .cast(DOLLAR_TOTAL),
            }
        )
        .where(
            (history_days >= min_days)
            & (history_amount > 0)
            & (scaled_day_amount > history_amount * factor)
        )
        .withColumn(
            "spike_ratio",
            scaled_day_amount.cast("double") / history_amount.cast("double"),
        )
    )
