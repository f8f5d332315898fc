"""Audit claims against payments to find missed payments, unauthorized payments and later claim changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from remitflow import policy
from remitflow.functions.dates import whole_minutes_between
from remitflow.functions.findings import first_matching_check
from remitflow.functions.money import round_half_even, round_half_up, total
from remitflow.functions.states import has_status, is_denied, is_live, is_payable
from remitflow.operators.accounts import filter_accounts_with_provider
from remitflow.operators.fact import GL_STATUS_KEYS, join_gl_statuses
from remitflow.operators.keyed import (
    first_per_key,
    skew_safe_join,
    ascending_nulls_last,
)
from remitflow.operators.reconciliation import MATCHED
from remitflow.operators.selection import (
    filter_adjudicated_as_of,
    adjudication_date,
    filter_payable,
    filter_unpaid,
    waiting,
)
from remitflow.operators.versions import VERSION_TIEBREAKERS, newest_versions
from remitflow.schemas import AMOUNT, DATE, DOLLAR_TOTAL


def late_adjudications(
    adjudications: DataFrame, payments: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return payable, unpaid claims adjudicated on a batch date after that day's run had started."""
    payable = filter_payable(adjudications).withColumn(
        "batch_date", adjudication_date()
    )
    with_run_start = skew_safe_join(
        payable, runs.select("batch_date", "started_at"), ["batch_date"], "inner"
    )
    late_unpaid = filter_unpaid(
        with_run_start.where(col("adjudicated_at") > col("started_at")), payments
    )
    return newest_versions(late_unpaid, per=["batch_date"]).select(
        "batch_date",
        "claim_id",
        "provider_npi",
        "adjudicated_at",
        round_half_even(AMOUNT).alias("amount"),
        whole_minutes_between(col("started_at"), col("adjudicated_at")).alias(
            "minutes_late"
        ),
    )


def rounding_drift(adjudications: DataFrame) -> DataFrame:
    """Compare each provider's total under half-up rounding with its total under the ledger's half-even rounding."""
    claims = newest_versions(
        filter_payable(adjudications).where(col(AMOUNT).isNotNull())
    )
    half_up = round_half_up(AMOUNT)
    half_even = round_half_even(AMOUNT)
    return claims.groupBy("provider_npi").agg(
        count("*").alias("claim_count"),
        count_if(half_up != half_even).alias("affected_claims"),
        total(half_up).alias("half_up_total"),
        total(half_even).alias("half_even_total"),
        total(half_up - half_even).alias("drift"),
    )


def sum_blocked_by_missing_accounts(
    adjudications: DataFrame, accounts: DataFrame, payments: DataFrame, batch_date: date
) -> DataFrame:
    """Sum, per provider, the approved amounts a batch skips because no claim version has a provider with an account."""
    providers_with_account = (
        filter_accounts_with_provider(accounts)
        .select("provider_npi", lit(True).alias("has_account"))
        .distinct()
    )
    versions = skew_safe_join(
        waiting(adjudications, payments, batch_date),
        providers_with_account,
        ["provider_npi"],
    )
    # Versions with an account sort first, so any claim that has one is filtered out below.
    sort_order = [
        asc_nulls_last("has_account"),
        desc("adjudicated_at"),
        *ascending_nulls_last(VERSION_TIEBREAKERS),
    ]
    blocked = first_per_key(versions, ["claim_id"], sort_order).where(
        col("has_account").isNull()
    )
    return blocked.groupBy("provider_npi").agg(
        count("*").alias("blocked_claims"),
        total(round_half_even(AMOUNT)).alias("blocked_amount"),
        F.min("adjudicated_at").alias("oldest_adjudicated_at"),
    )


def stale_approvals(
    batch: DataFrame, adjudications: DataFrame, batch_date: date
) -> DataFrame:
    """Return claims in a priced batch whose latest version is no longer payable or has a different provider."""
    reason = first_matching_check(
        {
            "NOT_PAYABLE": ~is_payable(),
            "PROVIDER_CHANGED": ~col("provider_npi").eqNullSafe(col("paid_provider")),
        }
    )
    return (
        newest_versions(filter_adjudicated_as_of(adjudications, batch_date))
        .join(_alias_payment_columns(batch), "claim_id")
        .select(
            "claim_id",
            col("paid_provider").alias("provider_npi"),
            col("paid_amount").alias("amount"),
            reason.alias("reason"),
            col("adjudication_decision").alias("newest_decision"),
            col("provider_npi").alias("newest_provider_npi"),
            col("adjudicated_at").alias("newest_at"),
        )
        .dropna(subset="reason")
    )


def find_payment_corrections(
    payments: DataFrame, adjudications: DataFrame
) -> DataFrame:
    """Return the amount to recover or top up for live payments whose claim now has a different amount or is denied."""
    entitled_amount = when(is_denied(), 0).when(is_payable(), round_half_even(AMOUNT))
    entitlements = newest_versions(adjudications).select(
        "claim_id", entitled_amount.alias("entitled_amount")
    )
    live_payments = payments.where(is_live()).select(
        "claim_id", "provider_npi", col(AMOUNT).alias("paid_amount")
    )
    correction = (col("entitled_amount") - col("paid_amount")).cast(DOLLAR_TOTAL)
    action = when(correction < 0, "RECOVER").otherwise("TOP_UP")
    mismatches = live_payments.join(entitlements, "claim_id").where(correction != 0)
    return mismatches.withColumns({"correction": correction, "action": action})


def find_unauthorized_payments(
    payments: DataFrame, adjudications: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return payments not authorized by the claim version in effect when their batch run started."""
    run_starts = runs.select(
        col("batch_date").alias("payment_batch_date"), "started_at"
    )
    with_run_start = skew_safe_join(
        _alias_payment_columns(payments, "payment_batch_date"),
        run_starts,
        ["payment_batch_date"],
        "inner",
    )
    versions = _get_latest_versions_before_runs(adjudications, runs).withColumnRenamed(
        "claim_id", "decided_claim"
    )
    as_of_condition = (col("decided_claim") == col("claim_id")) & (
        col("adjudicated_at") <= col("started_at")
    )
    effective_versions = newest_versions(
        with_run_start.join(versions, as_of_condition, "left")
    )

    paid_amount = col("paid_amount")
    authorized_amount = round_half_even(AMOUNT)
    finding = first_matching_check(
        {
            "NO_VERSION": col("adjudicated_at").isNull(),
            "NOT_PAYABLE": ~is_payable(),
            "WRONG_PROVIDER": ~col("provider_npi").eqNullSafe(col("paid_provider")),
            "ROUNDED_HALF_UP": (paid_amount != authorized_amount)
            & (paid_amount == round_half_up(AMOUNT)),
            "WRONG_AMOUNT": ~paid_amount.eqNullSafe(authorized_amount),
        }
    )
    findings = effective_versions.select(
        "claim_id",
        "payment_batch_date",
        finding.alias("finding"),
        "paid_amount",
        authorized_amount.alias("authorized_amount"),
        col("adjudicated_at").alias("version_at"),
    )
    return findings.dropna(subset="finding")


def _get_latest_versions_before_runs(
    adjudications: DataFrame, runs: DataFrame
) -> DataFrame:
    """Keep versions a run could have read: the latest per claim and interval, splitting each day at run start times."""
    run_starts = runs.groupBy(col("started_at").cast(DATE).alias("day")).agg(
        collect_set("started_at").alias("starts")
    )
    interval_index = array_size(
        F.filter("starts", lambda start: start < col("adjudicated_at"))
    )
    with_run_starts = skew_safe_join(
        adjudications.withColumn("day", adjudication_date()), run_starts, ["day"]
    )
    return newest_versions(
        with_run_starts.withColumn("part", interval_index), per=["day", "part"]
    ).select(*adjudications.columns)


def build_claim_lifecycles(
    adjudications: DataFrame, payments: DataFrame, gl_statuses: DataFrame
) -> DataFrame:
    """Build one row per claim covering its first adjudication, payment, settlement and ledger posting."""
    first_adjudications = adjudications.groupBy("claim_id").agg(
        F.min("adjudicated_at").alias("first_adjudicated_at"),
        F.min(when(is_payable(), col("adjudicated_at"))).alias("first_payable_at"),
    )
    matched_statuses = gl_statuses.where(col("gl_reconciliation_status") == MATCHED)
    posting_dates = matched_statuses.groupBy(*GL_STATUS_KEYS).agg(
        F.min("gl_posting_date").alias("gl_posting_date")
    )
    stage = coalesce(
        when(has_status(policy.SETTLED) & col("gl_posting_date").isNotNull(), "POSTED"),
        col("payment_status"),
        when(col("first_payable_at").isNotNull(), "AWAITING_PAYMENT").otherwise(
            "NOT_PAYABLE"
        ),
    )
    return first_adjudications.join(
        join_gl_statuses(payments, posting_dates), "claim_id", "full"
    ).select(
        "claim_id",
        stage.alias("stage"),
        "first_adjudicated_at",
        "first_payable_at",
        "payment_batch_date",
        "settlement_date",
        "gl_posting_date",
        datediff("payment_batch_date", col("first_payable_at").cast(DATE)).alias(
            "days_to_pay"
        ),
    )


def _alias_payment_columns(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Alias the payment's provider and amount columns to avoid name collisions when joining to claim versions."""
    return payments.select(
        "claim_id",
        col("provider_npi").alias("paid_provider"),
        col(AMOUNT).alias("paid_amount"),
        *extra_columns
    )
