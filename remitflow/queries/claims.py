"""Queries for the claim feed and daily batch selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitflow.functions.money import round_half_even, to_cents
from remitflow.operators import accounts, selection, versions
from remitflow.plans import quality
from remitflow.plans.disbursement import Disbursement
from remitflow.queries.common import (
    BATCH_DATE,
    RUN_ID,
    InputSource,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.schemas import AMOUNT, PENDING_PAYMENTS


def pending_payments(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Price and store a batch's approved, unpaid claims with their bank details, quarantining unpayable claims."""
    inputs = resolve_inputs(spark, data_dir)
    disbursement = Disbursement(create_scratch_store(spark, "pricing"), [batch_date])
    disbursement.price(
        inputs.adjudications, inputs.provider_accounts, RUN_ID, inputs.payments
    )
    return disbursement.batch().select(*PENDING_PAYMENTS.names)


def pending_claim_count(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count payable, unpaid adjudications by date to show whether each day's run has claims to process."""
    inputs = resolve_inputs(spark, data_dir)
    return selection.count_pending_by_date(inputs.adjudications, inputs.payments)


def duplicate_claims(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """List claims staged more than once before deduplication, and warn against submitting the duplicates."""
    return quality.check_staged_batch(
        create_scratch_store(spark, "staging-check"),
        resolve_inputs(spark, data_dir),
        batch_date,
    )


def latest_adjudication(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the latest decision for each claim in the versioned claim feed."""
    return versions.get_latest_decisions(resolve_inputs(spark, data_dir).adjudications)


def claim_version_history(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Store each claim's versions with validity periods (SCD Type 2) for point-in-time queries."""
    history = versions.build_version_history(
        resolve_inputs(spark, data_dir).adjudications
    )
    return create_scratch_store(spark, "history").save("claim_version_history", history)


def validate_adjudications(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Quarantine and count claim feed rows that would be silently dropped, be paid incorrectly or fail a batch."""
    return quality.check_adjudications(
        create_scratch_store(spark, "feed-check"),
        resolve_inputs(spark, data_dir).adjudications,
    )


def validate_provider_accounts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Validate provider bank details, flagging invalid numbers and conflicting accounts."""
    return quality.check_accounts(
        create_scratch_store(spark, "account-check"),
        resolve_inputs(spark, data_dir).provider_accounts,
    )


def scan_table(
    spark: SparkSession, data_dir: InputSource, table: str = "adjudications"
) -> DataFrame:
    """Read an input table after validating it against its declared schema."""
    return getattr(resolve_inputs(spark, data_dir), table)


def payable_decisions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Selection step: filter to fully or partially approved claim versions."""
    return selection.filter_payable(resolve_inputs(spark, data_dir).adjudications)


def adjudicated_as_of(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Selection step: filter to versions adjudicated on or before the batch date, including the backlog."""
    return selection.filter_adjudicated_as_of(
        resolve_inputs(spark, data_dir).adjudications, batch_date
    )


def unpaid_claims(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Selection step: filter to versions of claims that have no payment of any status."""
    inputs = resolve_inputs(spark, data_dir)
    return selection.filter_unpaid(inputs.adjudications, inputs.payments)


def attach_bank_details(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Selection step: join each version to its payee account, dropping unmatched rows."""
    inputs = resolve_inputs(spark, data_dir)
    return accounts.attach_bank_details(inputs.adjudications, inputs.provider_accounts)


def round_payment(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Pricing step: return each adjudicated amount with its value rounded half-even to cents."""
    return resolve_inputs(spark, data_dir).adjudications.select(
        "claim_id", AMOUNT, round_half_even(AMOUNT).alias("rounded")
    )


def amount_to_cents(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Pricing step: convert each payment amount to the integer cents used in bank files."""
    return resolve_inputs(spark, data_dir).payments.select(
        "claim_id", AMOUNT, to_cents(col(AMOUNT)).alias("cents")
    )
