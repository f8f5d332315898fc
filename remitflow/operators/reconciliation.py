"""Reconcile payments against the general ledger by date and provider."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, struct, when

from remitflow import policy
from remitflow.functions.money import dollar_text, ledger_total, total
from remitflow.functions.states import has_status
from remitflow.operators.keyed import union_by_name
from remitflow.policy import DEFAULT_VARIANCE_THRESHOLDS, VarianceThresholds
from remitflow.schemas import AMOUNT, LEDGER_VARIANCE, QUARANTINED_PAGES, VARIANCES
from remitflow.sources.ledger import parse_pages

MATCHED = "MATCHED"
REVIEW = "REVIEW"
ALERT = "ALERT"

PROVIDER_DAY_KEYS = ["payment_date", "provider_npi"]
SUBMITTED_ONLY = (policy.SUBMITTED,)

# Message template for each status that requires manual follow-up.
_MESSAGE_TEMPLATES = {
    ALERT: "LARGE VARIANCE for NPI %s: %s — escalate to Finance",
    REVIEW: "Variance for NPI %s: %s — flagged for Finance review",
}


def is_claim_payment_line() -> Column:
    """Return whether a journal line is a claim payment with a non-null accounting date."""
    return col("accounting_date").isNotNull() & col("description").startswith(
        policy.CLAIM_PAYMENT_PREFIX
    )


def filter_claim_payment_lines(entries: DataFrame) -> DataFrame:
    """Return the dated journal lines for claim payments, excluding accruals, refunds and fees."""
    return entries.where(is_claim_payment_line())


def filter_reconcilable_payments(
    payments: DataFrame, statuses: Sequence[str] = SUBMITTED_ONLY
) -> DataFrame:
    """Return the payments whose status counts as paid for reconciliation."""
    return payments.where(has_status(*statuses))


def aggregate_paid_totals(payments: DataFrame) -> DataFrame:
    """Count and sum payments by batch date and provider."""
    return payments.groupBy(
        col("payment_batch_date").alias("payment_date"), "provider_npi"
    ).agg(count("*").alias("claim_count"), total(AMOUNT).alias("paid_amount"))


def aggregate_ledger_totals(lines: DataFrame) -> DataFrame:
    """Count journal lines and sum their debits by accounting date and provider. Credit amounts are ignored."""
    return lines.groupBy(
        col("accounting_date").alias("payment_date"), "provider_npi"
    ).agg(
        count("*").alias("gl_line_count"),
        ledger_total("entered_debit").alias("gl_amount"),
    )


def aggregate_page_debits(pages: DataFrame) -> DataFrame:
    """Sum claim payment debits by accounting date and provider from a batch or streaming DataFrame of pages.

    Each invalid page is kept as a separate group, identified by `fault`, so pages are parsed once for
    both the report and the quarantine.
    """
    is_invalid = col("reason").isNotNull()
    invalid_page = when(is_invalid, struct(*QUARANTINED_PAGES.names))
    return (
        parse_pages(pages)
        .where(is_invalid | is_claim_payment_line())
        .groupBy("accounting_date", "provider_npi", invalid_page.alias("fault"))
        .agg(ledger_total("entered_debit").alias("entered_debit"))
    )


def join_paid_and_ledger_totals(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Return paid and ledger totals for every date and provider in either input, with 0 for a missing side.

    Lines with a null provider are grouped together.
    """
    paid_amounts = payments.select(
        col("payment_batch_date").alias("payment_date"), "provider_npi", AMOUNT
    )
    ledger_debits = lines.select(
        col("accounting_date").alias("payment_date"), "provider_npi", "entered_debit"
    )
    return (
        union_by_name(paid_amounts, ledger_debits)
        .groupBy(*PROVIDER_DAY_KEYS)
        .agg(
            count(AMOUNT).alias("claim_count"),
            count("entered_debit").alias("gl_line_count"),
            total(AMOUNT).alias("paid_amount"),
            ledger_total("entered_debit").alias("gl_amount"),
        )
    )


def gap() -> Column:
    """Return the signed variance: the ledger amount minus the paid amount."""
    return (col("gl_amount") - col("paid_amount")).cast(LEDGER_VARIANCE)


def classify_variances(
    totals: DataFrame, thresholds: VarianceThresholds = DEFAULT_VARIANCE_THRESHOLDS
) -> DataFrame:
    """Add the unrounded absolute `variance_usd` and its `status`. A variance must exceed a threshold to trigger it."""
    variance = F.abs(gap())
    status = (
        when(variance > thresholds.alert, ALERT)
        .when(variance > thresholds.review, REVIEW)
        .otherwise(MATCHED)
    )
    return totals.withColumns({"variance_usd": variance, "status": status})


def reconcile(
    payments: DataFrame,
    entries: DataFrame,
    statuses: Sequence[str] = SUBMITTED_ONLY,
    thresholds: VarianceThresholds = DEFAULT_VARIANCE_THRESHOLDS,
) -> DataFrame:
    """Build the variance report for every date in the inputs.

    By default only payments still in submitted status count as paid, so a settled payment shows as a
    variance. Pass `policy.ACTIVE_STATUSES` to include settled payments.
    """
    return classify_variances(
        join_paid_and_ledger_totals(
            filter_reconcilable_payments(payments, statuses),
            filter_claim_payment_lines(entries),
        ),
        thresholds,
    )


def filter_exceptions(report: DataFrame) -> DataFrame:
    """Return the report rows that require review or escalation."""
    return report.where(col("status") != MATCHED)


def build_exception_messages(report: DataFrame) -> DataFrame:
    """Return the report's exceptions, each with its review or escalation `message`."""
    provider = coalesce("provider_npi", lit("None"))
    amount = dollar_text("variance_usd")
    messages = (
        when(col("status") == status, format_string(template, provider, amount))
        for status, template in _MESSAGE_TEMPLATES.items()
    )
    return filter_exceptions(report).select(
        *VARIANCES.names, coalesce(*messages).alias("message")
    )


def summarize_by_status(report: DataFrame) -> DataFrame:
    """Aggregate counts and totals by date and status. Variances are absolute, so opposite errors don't cancel."""
    return report.groupBy("payment_date", "status").agg(
        count("*").alias("provider_count"),
        F.sum("claim_count").alias("claim_count"),
        total("paid_amount").alias("paid_amount"),
        ledger_total("gl_amount").alias("gl_amount"),
        total("variance_usd", kind=LEDGER_VARIANCE).alias("variance_usd"),
    )
