"""Explainable anomaly scoring for payments.

Each signal assigns a payment a discrete level, where higher is more suspicious. The signal's score is its
surprisal: the negative log of the fraction of payments at that level or higher.
Common values therefore score near 0 without manually tuned weights, and the scores are additive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    struct,
    var_pop,
    when,
)

from remitflow.functions.findings import name_of_largest
from remitflow.functions.money import round_half_even
from remitflow.functions.states import is_payable
from remitflow.operators.accounts import filter_accounts_with_provider
from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.validation import with_account_checks
from remitflow.operators.versions import get_latest_decisions
from remitflow.schemas import AMOUNT, INT
from remitflow.session import materialize, stored

# The signals that contribute to each score component.
SIGNALS = {
    "provider_score": ["amount_high_for_provider"],
    "member_score": ["amount_high_for_member", "service_paid_repeatedly"],
    "account_score": ["account_shared", "account_unsound"],
    "claim_score": ["claim_often_revised", "payment_unsupported"],
}

# Pseudo-count of payments used to shrink short histories toward the global distribution.
_PRIOR_WEIGHT = 5
_MIN_DEVIATION = 0.1
# A missing account ranks above an account that fails all three checks.
_NO_ACCOUNT_LEVEL = 4


def score_payments(
    payments: DataFrame, adjudications: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each payment with its `anomaly_score`, the four score components and its strongest signal."""
    signal_names = [name for signals in SIGNALS.values() for name in signals]
    levels = materialize(_compute_signal_levels(payments, adjudications, accounts))
    surprisals = stored(_compute_surprisal(levels, signal_names), "surprises")
    scored = levels
    for name in signal_names:
        signal_surprisals = surprisals.where(col("signal") == name).select(
            col("level").alias(name), "surprise"
        )
        scored = (
            skew_safe_join(scored, signal_surprisals, [name])
            .withColumn(name, col("surprise"))
            .drop("surprise")
        )
    total_score = sum(map(col, signal_names))
    return scored.select(
        "claim_id",
        "provider_npi",
        "payment_batch_date",
        AMOUNT,
        total_score.alias("anomaly_score"),
        *(
            sum(map(col, signals)).alias(component)
            for component, signals in SIGNALS.items()
        ),
        when(
            total_score > 0,
            name_of_largest({name.upper(): col(name) for name in signal_names}),
        ).alias("main_signal"),
    )


def _compute_signal_levels(
    payments: DataFrame, adjudications: DataFrame, accounts: DataFrame
) -> DataFrame:
    log_amounts = payments.withColumn("size", log1p(F.abs(AMOUNT)))
    mean, variance = (
        round(value or 0.0, 9)
        for value in log_amounts.agg(avg("size"), var_pop("size")).first()
    )
    log_amounts = log_amounts.withColumn("size", col("size") - mean)
    service_keys = ["member_id", "provider_npi", AMOUNT]
    repeated_services = (
        payments.dropna(subset="member_id")
        .groupBy(*service_keys)
        .count()
        .where(col("count") > 1)
    )
    decisions = get_latest_decisions(adjudications).select(
        "claim_id",
        "version_count",
        col("provider_npi").alias("entitled_provider"),
        when(is_payable(), round_half_even(AMOUNT)).alias("entitled_amount"),
    )
    features = log_amounts.join(decisions, "claim_id", "left")
    features = skew_safe_join(features, repeated_services, service_keys)
    features = skew_safe_join(
        features,
        _aggregate_amount_history(log_amounts, "member_id", "member_history"),
        ["member_id"],
    )
    provider_history = _aggregate_amount_history(
        log_amounts, "provider_npi", "provider_history"
    )
    features = skew_safe_join(
        features,
        provider_history.join(
            _compute_account_features(accounts), "provider_npi", "left"
        ),
        ["provider_npi"],
    )

    unsupported_level = (
        when(col("version_count").isNull(), 4)
        .when(~col("entitled_provider").eqNullSafe(col("provider_npi")), 3)
        .when(col("entitled_amount").isNull(), 2)
        .when((col(AMOUNT) - col("entitled_amount")) * 100 > 1, 1)
    )
    levels = {
        "amount_high_for_provider": _excess_level(col("provider_history"), variance),
        "amount_high_for_member": _excess_level(col("member_history"), variance),
        "service_paid_repeatedly": log2("count"),
        "account_shared": log2("holders"),
        "account_unsound": coalesce("faults", lit(_NO_ACCOUNT_LEVEL)),
        "claim_often_revised": log2("version_count"),
        "payment_unsupported": unsupported_level,
    }
    integer_levels = (
        greatest(floor(level), lit(0)).cast(INT).alias(name)
        for name, level in levels.items()
    )
    return features.select(
        "claim_id", "provider_npi", "payment_batch_date", AMOUNT, *integer_levels
    )


def _aggregate_amount_history(
    log_amounts: DataFrame, key: str, output_col: str
) -> DataFrame:
    log_amount = col("size")
    moments = struct(
        count("*").alias("count"),
        F.sum(log_amount).alias("sum"),
        F.sum(log_amount * log_amount).alias("squares"),
    )
    return log_amounts.dropna(subset=key).groupBy(key).agg(moments.alias(output_col))


def _excess_level(history: Column, global_variance: float) -> Column:
    """Return 2 * (z - 1), where z is the smoothed leave-one-out z-score of a payment's log amount in its history."""
    log_amount = col("size")
    weight = history["count"] - 1 + _PRIOR_WEIGHT
    mean = (history["sum"] - log_amount) / weight
    variance = (
        history["squares"] - log_amount * log_amount + _PRIOR_WEIGHT * global_variance
    ) / weight - mean * mean
    return 2 * (
        (log_amount - mean) / sqrt(greatest(variance, lit(_MIN_DEVIATION**2))) - 1
    )


def _compute_account_features(accounts: DataFrame) -> DataFrame:
    """Return the maximum number of `holders` and of failed checks (`faults`) across each provider's accounts."""
    account_keys = ["routing_number", "account_number"]
    holder_counts = (
        filter_accounts_with_provider(accounts)
        .dropna()
        .groupBy(*account_keys)
        .agg(count_distinct("provider_npi").alias("holders"))
    )
    failure_count = sum(
        failed.cast(INT)
        for failed in (~col("routing_ok"), ~col("account_ok"), col("conflicting"))
    )
    checked_accounts = skew_safe_join(
        with_account_checks(filter_accounts_with_provider(accounts)),
        holder_counts,
        account_keys,
    )
    return checked_accounts.groupBy("provider_npi").agg(
        F.max("holders").alias("holders"), F.max(failure_count).alias("faults")
    )


def _compute_surprisal(levels: DataFrame, signal_names: list[str]) -> DataFrame:
    """Compute the surprisal (`surprise`) of each observed `level` of each `signal`."""
    signal_window = Window.partitionBy("signal")
    surprisal = log(
        F.sum("count").over(signal_window)
        / F.sum("count").over(signal_window.orderBy(desc("level")))
    )
    counts = (
        levels.unpivot([], signal_names, "signal", "level")
        .groupBy("signal", "level")
        .count()
    )
    return counts.select("signal", "level", surprisal.alias("surprise"))
