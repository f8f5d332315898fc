"""Analysis of ledger variances: root causes, timing differences and persistence.

`lines` always refers to dated claim payment lines. Window functions run over a provider's daily totals, so
each partition has one row per calendar day regardless of the provider's payment volume.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lead,
    some,
    struct,
    unix_date,
    when,
)
from pyspark.sql.window import WindowSpec

from remitflow import policy
from remitflow.functions.findings import name_of_largest
from remitflow.functions.identifiers import named_claim
from remitflow.functions.money import ledger_total, total
from remitflow.functions.states import has_status, is_live, is_returned
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.operators.reconciliation import (
    ALERT,
    MATCHED,
    PROVIDER_DAY_KEYS,
    classify_variances,
    filter_exceptions,
    gap,
    join_paid_and_ledger_totals,
)
from remitflow.policy import DEFAULT_VARIANCE_THRESHOLDS
from remitflow.schemas import AMOUNT, LEDGER_VARIANCE


def _provider_date_window() -> WindowSpec:
    return Window.partitionBy("provider_npi").orderBy("payment_date")


def attribute_variance_causes(
    payments: DataFrame, lines: DataFrame, adjudications: DataFrame
) -> DataFrame:
    """Break down each exception in the standard report into amounts by cause and an unexplained remainder."""
    known_claims = (
        union_by_name(
            payments.withColumnRenamed("payment_batch_date", "paid_on"),
            adjudications.select("claim_id"),
        )
        .groupBy("claim_id")
        .agg(
            F.max("paid_on").alias("paid_on"),
            F.max("paid_on").isNull().alias("is_unrecorded"),
        )
    )
    ledger_entries = lines.select(
        col("accounting_date").alias("payment_date"),
        "provider_npi",
        "entered_debit",
        named_claim(col("description")).alias("claim_id"),
    )
    payment_entries = payments.select(
        col("payment_batch_date").alias("payment_date"),
        "provider_npi",
        "payment_status",
        AMOUNT,
    )
    totals = (
        union_by_name(
            skew_safe_join(ledger_entries, known_claims, ["claim_id"]), payment_entries
        )
        .groupBy(*PROVIDER_DAY_KEYS)
        .agg(
            total(AMOUNT, has_status(policy.SUBMITTED)).alias("paid_amount"),
            ledger_total("entered_debit").alias("gl_amount"),
            total(AMOUNT, has_status(policy.SETTLED)).alias("settled_amount"),
            total(AMOUNT, is_returned()).alias("returned_amount"),
            ledger_total("entered_debit", col("is_unrecorded")).alias(
                "unrecorded_amount"
            ),
            ledger_total("entered_debit", col("paid_on") != col("payment_date")).alias(
                "misdated_amount"
            ),
        )
    )
    explained = {
        cause: col(f"{cause.lower()}_amount")
        for cause in ("SETTLED", "RETURNED", "UNRECORDED", "MISDATED")
    }
    unexplained = (gap() - sum(explained.values())).cast(LEDGER_VARIANCE)
    magnitudes = {
        cause: F.abs(amount)
        for cause, amount in {**explained, "UNEXPLAINED": unexplained}.items()
    }
    return filter_exceptions(classify_variances(totals)).select(
        *PROVIDER_DAY_KEYS,
        gap().alias("gap"),
        *explained.values(),
        unexplained.alias("unexplained_amount"),
        name_of_largest(magnitudes).alias("main_cause"),
    )


def find_timing_offsets(
    report: DataFrame,
    within_days: int = 7,
    tolerance: Decimal = DEFAULT_VARIANCE_THRESHOLDS.review,
) -> DataFrame:
    """Match exceptions to the same provider's earliest offsetting exception in the next `within_days` days."""
    gaps = (
        filter_exceptions(report)
        .dropna(subset="provider_npi")
        .select(*PROVIDER_DAY_KEYS, gap().alias("gap"))
    )
    lookahead_window = (
        Window.partitionBy("provider_npi")
        .orderBy(unix_date("payment_date"))
        .rangeBetween(1, within_days)
    )
    with_later_gaps = gaps.withColumn(
        "later", collect_list(struct("payment_date", "gap")).over(lookahead_window)
    )
    offset = array_min(
        F.filter(
            "later", lambda candidate: F.abs(candidate["gap"] + col("gap")) <= tolerance
        )
    )
    return (
        with_later_gaps.withColumn("offset", offset)
        .dropna(subset="offset")
        .select(
            *gaps.columns,
            col("offset.payment_date").alias("offset_date"),
            col("offset.gap").alias("offset_gap"),
            (col("gap") + col("offset.gap")).cast(LEDGER_VARIANCE).alias("net_gap"),
        )
    )


def find_exception_streaks(report: DataFrame, min_length: int = 3) -> DataFrame:
    """Return each provider's streaks of at least `min_length` exceptions with no matched date in between."""
    is_matched = col("status") == MATCHED
    with_streak_ids = report.withColumns(
        {
            "streak": count_if(is_matched).over(_provider_date_window()),
            "is_last": lead("payment_date").over(_provider_date_window()).isNull(),
        }
    )
    return (
        filter_exceptions(with_streak_ids)
        .groupBy("provider_npi", "streak")
        .agg(
            F.min("payment_date").alias("start_date"),
            F.max("payment_date").alias("end_date"),
            count("*").alias("date_count"),
            count_if(col("status") == ALERT).alias("alert_count"),
            total("variance_usd", kind=LEDGER_VARIANCE).alias("total_variance"),
            some("is_last").alias("is_ongoing"),
        )
        .where(col("date_count") >= min_length)
        .drop("streak")
    )


def compute_running_balances(
    payments: DataFrame,
    lines: DataFrame,
    tolerance: Decimal = DEFAULT_VARIANCE_THRESHOLDS.review,
) -> DataFrame:
    """Compute the running balance of live payments minus net ledger postings per provider and date.

    For a balance outside the tolerance, `open_since` is the date it most recently moved outside it.
    """
    net_lines = lines.withColumn(
        "entered_debit", col("entered_debit") - col("entered_credit")
    )
    daily_totals = join_paid_and_ledger_totals(payments.where(is_live()), net_lines)
    is_open = F.abs("balance") > tolerance
    is_newly_open = is_open & ~lag(is_open, 1, False).over(_provider_date_window())
    return (
        daily_totals.withColumn(
            "balance", F.sum(-gap()).over(_provider_date_window()).cast(LEDGER_VARIANCE)
        )
        .withColumn("opened_on", when(is_newly_open, col("payment_date")))
        .select(
            "provider_npi",
            col("payment_date").alias("activity_date"),
            "paid_amount",
            col("gl_amount").alias("gl_net_amount"),
            "balance",
            when(is_open, F.max("opened_on").over(_provider_date_window())).alias(
                "open_since"
            ),
        )
    )
