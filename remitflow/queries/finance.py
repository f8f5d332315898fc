"""Queries for accounting and treasury."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from remitflow.analytics import banks, finance
from remitflow.operators.netting import compute_debt_aging, carry_forward
from remitflow.queries.common import InputSource, load_ledger_lines, resolve_inputs


def month_end_close(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Aggregate payments, returns and ledger postings by month and provider, with monthly and grand totals."""
    inputs = resolve_inputs(spark, data_dir)
    return finance.month_end_close(inputs.payments, load_ledger_lines(inputs))


def gl_status_aging(
    spark: SparkSession, data_dir: InputSource, as_of: date = date(2024, 4, 1)
) -> DataFrame:
    """Build an aging report of the payments not yet marked as matched in the ledger."""
    inputs = resolve_inputs(spark, data_dir)
    return finance.compute_unmatched_payment_aging(
        inputs.payments, inputs.gl_claim_status, as_of
    )


def unpaid_liability_aging(
    spark: SparkSession,
    data_dir: InputSource,
    month_ends: Sequence[date] = (
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 31),
    ),
) -> DataFrame:
    """Compute the approved but unpaid liability by provider and aging bucket for each month-end accrual."""
    inputs = resolve_inputs(spark, data_dir)
    return finance.compute_unpaid_liability(
        inputs.adjudications, inputs.payments, month_ends
    )


def daily_cash_in_transit(
    spark: SparkSession,
    data_dir: InputSource,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 4, 7),
) -> DataFrame:
    """Compute the daily balance of payments sent to providers but not yet settled."""
    return finance.compute_cash_in_transit(
        resolve_inputs(spark, data_dir).payments, start, end
    )


def payment_cube(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Aggregate payments into a cube by month, decision, network and status, including all subtotals."""
    inputs = resolve_inputs(spark, data_dir)
    return finance.payment_cube(inputs.payments, inputs.adjudications)


def member_year_to_date(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each member's monthly and year-to-date paid totals for benefit statements."""
    return finance.member_year_to_date(resolve_inputs(spark, data_dir).payments)


def negative_balance_carry_forward(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Net a provider's negative batch totals against its later batches."""
    return carry_forward(resolve_inputs(spark, data_dir).payments)


def debt_write_off(
    spark: SparkSession,
    data_dir: InputSource,
    as_of: date = date(2024, 4, 15),
    write_off_after_days: int = 90,
) -> DataFrame:
    """Age each provider's carried-forward debt, flagging what netting no longer recovers for invoicing or write-off."""
    return compute_debt_aging(
        resolve_inputs(spark, data_dir).payments, as_of, write_off_after_days
    )


def bank_rejection_rates(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report weekly rejection rates and rejection codes per receiving bank."""
    inputs = resolve_inputs(spark, data_dir)
    return banks.compute_rejection_rates(inputs.payments, inputs.provider_accounts)


def settlement_lag_percentiles(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each bank's settlement lag percentiles in business days, for comparison with the SLA."""
    inputs = resolve_inputs(spark, data_dir)
    return banks.compute_settlement_percentiles(
        inputs.payments, inputs.provider_accounts
    )
