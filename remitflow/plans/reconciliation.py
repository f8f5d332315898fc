"""Jobs that maintain the variance report and draft correcting journal entries for the ledger."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from remitflow.analytics import journal
from remitflow.functions.dates import calendar_days, day_before, utc_literal
from remitflow.functions.money import ledger_total, total
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.operators.reconciliation import (
    MATCHED,
    SUBMITTED_ONLY,
    filter_exceptions,
    reconcile,
)
from remitflow.plans.ingestion import load_gl_entries
from remitflow.plans.store import Store
from remitflow.schemas import LEDGER_VARIANCE


def store_report(
    store: Store,
    report: DataFrame,
    run_time: datetime,
    clear: Sequence[date] | None = None,
) -> None:
    """Atomically overwrite each date partition present in `report`, setting `reconciled_at` to `run_time`.

    Dates with no rows keep their existing data, unless `clear` lists all the recomputed dates.
    """
    store.variance_report.replace(
        report.withColumn("reconciled_at", utc_literal(run_time)), clear
    )


def reconcile_date(
    store: Store,
    payments: DataFrame,
    pages: DataFrame,
    run_time: datetime,
    payment_date: date | None = None,
    statuses: Sequence[str] = SUBMITTED_ONLY,
) -> DataFrame:
    """Reconcile one date, by default the UTC day before `run_time`, and return its stored report rows."""
    day = payment_date or day_before(run_time)
    reconcile_period(store, payments, pages, run_time, (day, day), statuses)
    return store.variance_report.read([day])


def reconcile_period(
    store: Store,
    payments: DataFrame,
    pages: DataFrame,
    run_time: datetime,
    period: tuple[date, date] | None = None,
    statuses: Sequence[str] = SUBMITTED_ONLY,
    exceptions_only: bool = False,
) -> None:
    """Load new `pages`, then reconcile the inclusive date range `period`, or all dates if it is None."""
    load_gl_entries(store, pages, run_time)
    report = reconcile_stored(
        store, payments, calendar_days(*period) if period else None, statuses
    )
    store_report(
        store, filter_exceptions(report) if exceptions_only else report, run_time
    )


def reconcile_stored(
    store: Store,
    payments: DataFrame,
    days: Sequence[date] | None,
    statuses: Sequence[str] = SUBMITTED_ONLY,
) -> DataFrame:
    """Build the variance report for `days` (all dates if None), reading only those ledger partitions."""
    if days is not None:
        payments = payments.where(col("payment_batch_date").isin(days))
    return reconcile(payments, store.gl_entries.read(days), statuses)


def reconcile_incrementally(
    store: Store,
    payments: DataFrame,
    pages: DataFrame,
    run_time: datetime,
    statuses: Sequence[str] = SUBMITTED_ONLY,
) -> None:
    """Load new `pages`, reconcile every date with new ledger lines, and log the outcome in `ledger_loads`.

    Includes any loads not yet logged, whether they came from another job or an interrupted run of this one.
    """
    load_gl_entries(store, pages, run_time)
    watermark = max(store.ledger_loads.partitions(), default=0)
    pending = store.ledger_pages_taken.read(
        [load for load in store.ledger_pages_taken.partitions() if load > watermark]
    )
    nonempty = pending.where(col("new_lines") > 0)
    days = store.gl_entries.partitions_of(nonempty)
    non_null_days = [day for day in days if day]
    store_report(
        store, reconcile_stored(store, payments, non_null_days, statuses), run_time
    )

    report = store.variance_report.read(non_null_days).where(
        col("reconciled_at") == utc_literal(run_time)
    )
    combined = union_by_name(
        store.gl_entries.read(days),
        report.withColumnRenamed("payment_date", "accounting_date"),
    )
    by_date = combined.groupBy("accounting_date").agg(
        count("position").alias("stored_lines"),
        ledger_total("gl_amount").alias("gl_amount"),
        total("variance_usd", kind=LEDGER_VARIANCE).alias("variance_usd"),
        count_if(col("status") != MATCHED).alias("exception_count"),
    )
    by_load = pending.groupBy("load_no").agg(
        count_if("is_quarantined").alias("quarantined_pages")
    )
    counts = nonempty.groupBy("load_no", "loaded_at", "accounting_date").agg(
        F.sum("new_lines").alias("new_lines")
    )
    store.ledger_loads.add_partitions(
        skew_safe_join(counts, by_date, ["accounting_date"]).join(by_load, "load_no")
    )


def draft_journal(
    store: Store, payments: DataFrame, lines: DataFrame, accounting_date: date
) -> DataFrame:
    """Write the correcting journal to `journals/<date>/page_no=<n>/`, overwriting any existing one for that date."""
    corrections = journal.build_correction_lines(payments, lines)
    writer = journal.build_journal_pages(
        corrections, accounting_date
    ).write.partitionBy("page_no")
    writer.option("partitionOverwriteMode", "static").json(
        store.path(f"journals/{accounting_date}"), mode="overwrite"
    )
    return corrections
