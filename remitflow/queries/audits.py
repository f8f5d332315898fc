"""Audit queries for duplicate, incorrect and missing claim payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import claim_audits, payment_audits
from remitflow.plans.quality import check_history
from remitflow.queries.common import (
    BATCH_DATE,
    InputSource,
    build_priced_batch,
    create_scratch_store,
    resolve_inputs,
)


def late_adjudications(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List payable, unpaid claims adjudicated after that day's batch had started."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.late_adjudications(
        inputs.adjudications, inputs.payments, inputs.batch_runs
    )


def rounding_drift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the drift in each provider's total between half-up rounding and the ledger's half-even rounding."""
    return claim_audits.rounding_drift(resolve_inputs(spark, data_dir).adjudications)


def claims_without_accounts(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Sum the approved amounts excluded from a batch because the provider has no bank account on file."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.sum_blocked_by_missing_accounts(
        inputs.adjudications, inputs.provider_accounts, inputs.payments, batch_date
    )


def stale_approvals(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Flag claims in the batch whose latest version no longer supports the payment."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.stale_approvals(
        build_priced_batch(inputs, batch_date), inputs.adjudications, batch_date
    )


def payment_corrections_due(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the amount to recover or top up for claims whose paid amount differs from the latest decision."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.find_payment_corrections(inputs.payments, inputs.adjudications)


def payment_authorization_audit(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Validate each payment against the claim version in effect when its batch started."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.find_unauthorized_payments(
        inputs.payments, inputs.adjudications, inputs.batch_runs
    )


def batch_history_replay(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Replay every past batch run from the claim feed and compare each claim with its recorded payment."""
    return check_history(
        create_scratch_store(spark, "replay"), resolve_inputs(spark, data_dir)
    )


def claim_lifecycle(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Track each claim from first adjudication through payment and settlement to ledger posting."""
    inputs = resolve_inputs(spark, data_dir)
    return claim_audits.build_claim_lifecycles(
        inputs.adjudications, inputs.payments, inputs.gl_claim_status
    )


def double_paid_claims(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find claims with active payments in more than one batch, and the amount overpaid."""
    inputs = resolve_inputs(spark, data_dir)
    return payment_audits.find_double_paid_claims(
        inputs.payment_records, inputs.payments
    )


def suspected_duplicate_payments(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Find services likely paid again under a new claim id, which deduplication by claim id cannot detect."""
    return payment_audits.find_suspected_duplicates(
        resolve_inputs(spark, data_dir).payments
    )


def payment_record_drift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List mismatches between the payments table and the payment records that feed the fact table."""
    inputs = resolve_inputs(spark, data_dir)
    return payment_audits.find_record_mismatches(
        inputs.payments, inputs.payment_records
    )


def reissue_candidates(
    spark: SparkSession, data_dir: InputSource, as_of: date = date(2024, 4, 8)
) -> DataFrame:
    """List rejected and reversed payments that have not been successfully reissued."""
    inputs = resolve_inputs(spark, data_dir)
    return payment_audits.reissue_candidates(
        inputs.payments, inputs.payment_records, as_of
    )
