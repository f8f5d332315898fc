"""Queries that read the general ledger and reconcile payments against it."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitflow import policy
from remitflow.functions.dates import utc_literal
from remitflow.operators import reconciliation, validation
from remitflow.operators.payments import apply_responses
from remitflow.operators.reconciliation import PROVIDER_DAY_KEYS
from remitflow.plans.ingestion import load_gl_entries
from remitflow.plans.reconciliation import (
    draft_journal,
    reconcile_incrementally,
    reconcile_date,
    reconcile_period,
)
from remitflow.queries.common import (
    BOOKS_CLOSED_AT,
    InputSource,
    load_ledger_lines,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.sources.ledger import read_entries
from remitflow.sources.responses import read_responses


def read_gl_entries(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Parse the stored ledger pages into a table of journal lines with exact amounts."""
    store = create_scratch_store(spark, "ledger")
    load_gl_entries(store, resolve_inputs(spark, data_dir).gl_pages, BOOKS_CLOSED_AT)
    return store.gl_entries.read()


def gl_entries_incremental(
    spark: SparkSession,
    data_dir: InputSource,
    load_times: Sequence[datetime] = (
        datetime(2024, 3, 1),
        datetime(2024, 3, 29),
        BOOKS_CLOSED_AT,
    ),
) -> DataFrame:
    """Incrementally load ledger pages at each load time and reconcile the dates with new lines."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "ledger")
    for load_time in load_times:
        reconcile_incrementally(
            store,
            inputs.payments,
            inputs.gl_pages.where(col("fetched_at") < utc_literal(load_time)),
            load_time,
        )
    return store.ledger_loads.read().drop("load_no")


def gl_correcting_journal(
    spark: SparkSession,
    data_dir: InputSource,
    accounting_date: date = date(2024, 4, 15),
) -> DataFrame:
    """Draft correcting journal lines, as ledger pages, that adjust each payment's postings to the amount paid."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "journal")
    updated_payments = apply_responses(
        inputs.payments, read_responses(inputs.response_files)
    )
    return draft_journal(
        store, updated_payments, load_ledger_lines(inputs), accounting_date
    )


def gl_fetch_completeness(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Flag ledger fetches with missing or invalid pages or truncated pagination, whose dates must be refetched."""
    return validation.check_fetch_completeness(resolve_inputs(spark, data_dir).gl_pages)


def gl_refetch_plan(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List the dates to refetch, with the request count and minutes required at the ledger's rate limit."""
    return validation.build_refetch_plan(gl_fetch_completeness(spark, data_dir))


def gl_reconciliation_job(
    spark: SparkSession,
    data_dir: InputSource,
    payment_date: date | None = None,
    as_of: datetime = datetime(2024, 3, 29, 12),
) -> DataFrame:
    """Reconcile one date, by default the day before `as_of`, and write its variance report."""
    inputs = resolve_inputs(spark, data_dir)
    return reconcile_date(
        create_scratch_store(spark, "reconciliation"),
        inputs.payments,
        inputs.gl_pages,
        as_of,
        payment_date,
    )


def variance_report_rerun(
    spark: SparkSession,
    data_dir: InputSource,
    backfilled_at: datetime = datetime(2024, 3, 25),
    rerun_at: datetime = BOOKS_CLOSED_AT,
    rerun_period: tuple[date, date] = (date(2024, 3, 18), date(2024, 3, 28)),
) -> DataFrame:
    """Backfill the report from pages fetched before `backfilled_at`, then rerun a period's exceptions with all pages."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "rerun")
    backfill_pages = inputs.gl_pages.where(
        col("fetched_at") < utc_literal(backfilled_at)
    )
    reconcile_period(store, inputs.payments, backfill_pages, backfilled_at)
    reconcile_period(
        store,
        inputs.payments,
        inputs.gl_pages,
        rerun_at,
        rerun_period,
        exceptions_only=True,
    )
    return store.variance_report.read()


def reconcile(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconcile submitted payments for all dates without writing the report."""
    inputs = resolve_inputs(spark, data_dir)
    return reconciliation.reconcile(inputs.payments, read_entries(inputs.gl_pages))


def reconcile_with_settled(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconcile all dates, including settled payments so that settlement isn't reported as a variance."""
    inputs = resolve_inputs(spark, data_dir)
    return reconciliation.reconcile(
        inputs.payments, read_entries(inputs.gl_pages), policy.ACTIVE_STATUSES
    )


def variance_exceptions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List the variances that require manual review, each with its review or escalation message."""
    return reconciliation.build_exception_messages(reconcile(spark, data_dir))


def reconciliation_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Summarize reconciliation results by date and status for the finance team."""
    return reconciliation.summarize_by_status(reconcile(spark, data_dir))


def submitted_payments(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: filter to submitted payments, which count as paid."""
    return reconciliation.filter_reconcilable_payments(
        resolve_inputs(spark, data_dir).payments
    )


def claim_payment_gl_lines(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: load the claim payment ledger lines that have an accounting date."""
    return load_ledger_lines(resolve_inputs(spark, data_dir))


def provider_paid_totals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: aggregate paid amounts by date and provider."""
    return reconciliation.aggregate_paid_totals(submitted_payments(spark, data_dir))


def provider_gl_totals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: aggregate ledger debits by date and provider."""
    return reconciliation.aggregate_ledger_totals(
        claim_payment_gl_lines(spark, data_dir)
    )


def match_provider_totals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: join paid and ledger totals, defaulting a missing side to 0."""
    return reconciliation.join_paid_and_ledger_totals(
        submitted_payments(spark, data_dir), claim_payment_gl_lines(spark, data_dir)
    )


def reconciled_providers(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: list the date and provider keys present in either the payments or the ledger."""
    return match_provider_totals(spark, data_dir).select(*PROVIDER_DAY_KEYS)


def absolute_variance(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: compute the absolute, unrounded difference between paid and ledger totals."""
    return reconcile(spark, data_dir).select(*PROVIDER_DAY_KEYS, "variance_usd")


def classify_variance(
    spark: SparkSession,
    data_dir: InputSource,
    thresholds: policy.VarianceThresholds = policy.DEFAULT_VARIANCE_THRESHOLDS,
) -> DataFrame:
    """Reconciliation step: assign a status to each variance using the given thresholds."""
    return reconciliation.classify_variances(
        match_provider_totals(spark, data_dir), thresholds
    ).select(*PROVIDER_DAY_KEYS, "status")


def variance_messages(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Reconciliation step: build messages for the exceptions that remain when settled payments count as paid."""
    return reconciliation.build_exception_messages(
        reconcile_with_settled(spark, data_dir)
    ).select(*PROVIDER_DAY_KEYS, "message")


def write_variance_report(
    spark: SparkSession, data_dir: InputSource, as_of: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Reconciliation step: write the variance report for all dates and read it back."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "report")
    reconcile_period(store, inputs.payments, inputs.gl_pages, as_of)
    return store.variance_report.read()
