"""Queries that explain and track variances between payments and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import ledger_matching, variance_search, variances
from remitflow.queries.common import InputSource, load_ledger_lines, resolve_inputs
from remitflow.queries.reconciliation import reconcile_with_settled


def variance_causes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Break down each variance into settled, returned, unrecorded, misdated and unexplained amounts."""
    inputs = resolve_inputs(spark, data_dir)
    return variances.attribute_variance_causes(
        inputs.payments, load_ledger_lines(inputs), inputs.adjudications
    )


def variance_subset_search(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Propose a subset of payments and ledger lines that accounts for each variance not explained by settlement."""
    inputs = resolve_inputs(spark, data_dir)
    return variance_search.propose_explanations(
        inputs.payments, load_ledger_lines(inputs)
    )


def variance_timing_offsets(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find variances offset by an opposite variance within a week, which finance can close as late postings."""
    return variances.find_timing_offsets(reconcile_with_settled(spark, data_dir))


def variance_streaks(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find providers with consecutive reconciliation exceptions, which indicate a persistent problem."""
    return variances.find_exception_streaks(reconcile_with_settled(spark, data_dir))


def provider_running_balance(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each provider's running balance of payments against net postings and the date it became outstanding."""
    inputs = resolve_inputs(spark, data_dir)
    return variances.compute_running_balances(
        inputs.payments, load_ledger_lines(inputs)
    )


def claim_gl_match(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Match payments to ledger lines one-to-one by claim ID, falling back to provider, date and amount."""
    inputs = resolve_inputs(spark, data_dir)
    return ledger_matching.match_payments(inputs.payments, load_ledger_lines(inputs))


def duplicate_gl_postings(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find payments that were debited more than once in the ledger."""
    inputs = resolve_inputs(spark, data_dir)
    return ledger_matching.find_duplicate_postings(
        load_ledger_lines(inputs), inputs.payments
    )


def gl_mark_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Validate finance's GL reconciliation statuses, which the payment fact table relies on, against ledger lines."""
    inputs = resolve_inputs(spark, data_dir)
    return ledger_matching.find_disputed_marks(
        inputs.payments, load_ledger_lines(inputs), inputs.gl_claim_status
    )


def uncredited_returns(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find returned payments that have not been credited back in the ledger, which overstates claim costs."""
    inputs = resolve_inputs(spark, data_dir)
    return ledger_matching.find_uncredited_returns(
        inputs.payments, load_ledger_lines(inputs)
    )


def gl_fifo_clearing(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Clear each provider's payments against its ledger debits in FIFO order and report the open amounts."""
    inputs = resolve_inputs(spark, data_dir)
    return ledger_matching.clear_payments_fifo(
        inputs.payments, load_ledger_lines(inputs)
    )
