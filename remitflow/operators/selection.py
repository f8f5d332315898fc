"""Select and price the claims for a payment batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from remitflow.functions.money import round_half_even, total
from remitflow.functions.states import is_payable
from remitflow.operators.accounts import (
    ACCOUNT,
    ROUTING,
    attach_bank_details,
    bank_details_error,
    filter_accounts_with_provider,
)
from remitflow.operators.keyed import first_per_key, skew_safe_join
from remitflow.operators.versions import newest_versions
from remitflow.schemas import ADJUDICATIONS, AMOUNT, DATE


def adjudication_date() -> Column:
    """Return the UTC date of `adjudicated_at`."""
    return col("adjudicated_at").cast(DATE)


def filter_payable(adjudications: DataFrame) -> DataFrame:
    """Return the versions that fully or partially approve a claim."""
    return adjudications.where(is_payable())


def filter_adjudicated_as_of(adjudications: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions adjudicated on or before `as_of_date`, so that a batch also picks up any backlog."""
    return adjudications.where(adjudication_date() <= as_of_date)


def filter_unpaid(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the rows whose claim has no payment of any status. Rejected payments are not retried automatically."""
    return skew_safe_join(
        claims, payments.select("claim_id"), ["claim_id"], "left_anti"
    )


def waiting(
    adjudications: DataFrame, payments: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the payable versions of unpaid claims adjudicated on or before `as_of_date`."""
    return filter_unpaid(
        filter_adjudicated_as_of(filter_payable(adjudications), as_of_date), payments
    )


def price(claims: DataFrame) -> DataFrame:
    """Round amounts to cents, keep the original as `source_amount`, and add a failure `reason` (null if payable)."""
    missing_amount = when(col(AMOUNT).isNull(), "MISSING_AMOUNT")
    reason = coalesce(missing_amount, bank_details_error(col(ROUTING), col(ACCOUNT)))
    return claims.withColumns(
        {
            "source_amount": col(AMOUNT),
            AMOUNT: round_half_even(AMOUNT),
            "reason": reason,
        }
    )


def select_batches(
    adjudications: DataFrame,
    accounts: DataFrame,
    payments: DataFrame,
    batch_dates: Sequence[date],
    latest_first: bool = False,
) -> DataFrame:
    """Return one priced row per unpaid claim, with the `batch_date` of the first batch that can pay it.

    A batch uses a claim's latest payable version whose provider has an account, even if a later
    version denies the claim. With `latest_first`, only the latest version overall is considered.

    In both modes the selection changes only on the first batch date after a new version arrives, so
    any number of consecutive batches can be computed in one pass over the feed. A claim that no batch
    can pay keeps the `reason` and date of its first attempt.
    """
    sorted_dates = sorted(batch_dates)
    batch_keys = ["batch_date"] if len(sorted_dates) > 1 else []
    first_eligible_date = coalesce(
        *(when(adjudication_date() <= day, lit(day)) for day in sorted_dates)
    )
    versions = filter_unpaid(
        filter_adjudicated_as_of(adjudications, sorted_dates[-1]), payments
    ).withColumn("batch_date", first_eligible_date)
    if latest_first:
        selected = attach_bank_details(
            filter_payable(newest_versions(versions, batch_keys)), accounts
        )
    else:
        selected = newest_versions(
            attach_bank_details(filter_payable(versions), accounts), batch_keys
        )
    attempts = price(selected)
    return (
        first_per_key(attempts, ["claim_id"], [col("reason").isNotNull(), "batch_date"])
        if batch_keys
        else attempts
    )


def filter_ready_to_pay(priced_claims: DataFrame) -> DataFrame:
    """Return the priced claims that can be paid."""
    return priced_claims.where(col("reason").isNull()).drop("reason")


def filter_quarantined(priced_claims: DataFrame) -> DataFrame:
    """Return the priced claims that cannot be paid, with the reason."""
    return priced_claims.where(col("reason").isNotNull())


def count_pending_by_date(adjudications: DataFrame, payments: DataFrame) -> DataFrame:
    """Count payable, unpaid rows and claims per adjudication date, to show whether that day's run has new work."""
    dated_claims = (
        filter_payable(adjudications)
        .select("claim_id", adjudication_date().alias("adjudication_date"))
        .dropna()
    )
    return (
        filter_unpaid(dated_claims, payments)
        .groupBy("adjudication_date")
        .agg(
            count("*").alias("pending_rows"),
            count_distinct("claim_id").alias("pending_claims"),
        )
    )


def staged_duplicates(
    adjudications: DataFrame, accounts: DataFrame, payments: DataFrame, as_of_date: date
) -> DataFrame:
    """Find claims that would be sent more than once if versions and accounts were joined without deduplication.

    The join fan-out is computed by multiplying the row counts on both sides, without generating the rows.
    """
    versions = (
        waiting(adjudications, payments, as_of_date)
        .groupBy(*ADJUDICATIONS.names)
        .agg(count("*").alias("copies"))
    )
    account_counts = (
        filter_accounts_with_provider(accounts)
        .groupBy("provider_npi")
        .agg(count("*").alias("account_rows"))
    )
    pair_count = col("copies") * col("account_rows")
    return (
        skew_safe_join(versions, account_counts, ["provider_npi"], "inner")
        .groupBy("claim_id")
        .agg(
            F.sum(pair_count).alias("staged_rows"),
            F.sum("copies").alias("adjudication_rows"),
            count("*").alias("distinct_versions"),
            total(round_half_even(AMOUNT) * pair_count).alias("staged_amount"),
        )
        .where(col("staged_rows") > 1)
    )
