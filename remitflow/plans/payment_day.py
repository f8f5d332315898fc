"""The daily payment pipeline, from adjudicated claims to the finance summary."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from remitflow import policy
from remitflow.errors import BatchHeldError
from remitflow.functions.dates import Clock, now
from remitflow.functions.money import coalesce_to_zero, total
from remitflow.functions.states import has_status
from remitflow.operators import selection
from remitflow.operators.keyed import prefilter_by_keys
from remitflow.operators.payments import build_batch_summaries
from remitflow.operators.reconciliation import ALERT, MATCHED, REVIEW
from remitflow.plans.disbursement import Disbursement
from remitflow.plans.reconciliation import reconcile_date
from remitflow.plans.responses import apply_response_files
from remitflow.plans.store import Store
from remitflow.policy import Originator
from remitflow.schemas import AMOUNT, LONG, STRING
from remitflow.sources.responses import filter_files_by_batch
from remitflow.sources.tables import Inputs

log = logging.getLogger(__name__)


def run_payment_day(
    store: Store,
    inputs: Inputs,
    batch_date: date,
    run_id: str,
    clock: Clock,
    originator: Originator,
    latest_first: bool = False,
    net_debts: bool = False,
) -> DataFrame:
    """Disburse a date's batch, apply its responses and reconcile it; return the outcome per provider.

    Safe to rerun at any point: completed payout steps are skipped, while response processing and
    reconciliation pick up newly arrived data. At or after the bank's cutoff, an unreleased batch is
    priced but held, and `BatchHeldError` is raised. The finance summary is written even on failure.
    """
    disbursement = Disbursement(store, [batch_date], latest_first, net_debts)
    pending_count = None
    try:
        store.adopt_payments(inputs.payments)
        pending_count = count_pending_rows(store, inputs, batch_date)
        log.info("%d payable rows of %s are waiting", pending_count, batch_date)
        disbursement.run(inputs, run_id, clock, originator)
        apply_response_files(
            store, filter_files_by_batch(inputs.response_files, batch_date)
        )
        report = reconcile_date(
            store,
            store.payments.read([batch_date]),
            inputs.gl_pages,
            now(clock),
            batch_date,
        )
    except Exception as failure:
        write_finance_summary(store, batch_date, pending_count, failure)
        raise
    write_finance_summary(store, batch_date, pending_count)
    return build_provider_outcomes(
        disbursement.recorded_payments(), disbursement.entries(), report
    )


def count_pending_rows(store: Store, inputs: Inputs, batch_date: date) -> int:
    """Count the payable, unpaid rows adjudicated on `batch_date`, excluding the backlog.

    The count is persisted on the first run and reused on reruns.
    """
    metadata_key = f"waiting/{batch_date}"
    if store.noted(metadata_key) is None:
        store.note(
            metadata_key,
            get_pending_for_date(
                inputs.adjudications, store.payments.read(), batch_date
            ).count(),
        )
    return int(store.noted(metadata_key))


def get_pending_for_date(
    adjudications: DataFrame, payments: DataFrame, day: date
) -> DataFrame:
    """Return the payable, unpaid rows for `day`. Payments are prefiltered to that day's claims before any shuffle."""
    payable = selection.filter_payable(adjudications).where(
        selection.adjudication_date() == day
    )
    return selection.filter_unpaid(
        payable, prefilter_by_keys(payments, payable, ["claim_id"])
    )


def write_finance_summary(
    store: Store,
    batch_date: date,
    waiting_rows: int | None,
    failure: Exception | None = None,
) -> None:
    """Write the date's totals, open variance counts and run outcome, based on the data stored so far."""
    outcome = (
        "COMPLETE"
        if failure is None
        else "HELD" if isinstance(failure, BatchHeldError) else "FAILED"
    )
    batch_run = store.spark.range(1).select(lit(batch_date).alias("batch_date"))
    variances = (
        store.variance_report.read([batch_date])
        .groupBy(col("payment_date").alias("batch_date"))
        .agg(
            count_if(col("status") == REVIEW).alias("review_count"),
            count_if(col("status") == ALERT).alias("alert_count"),
        )
    )
    summary = (
        build_batch_summaries(batch_run, store.payments.read([batch_date]))
        .join(variances, "batch_date", "left")
        .withColumns(coalesce_to_zero("review_count", "alert_count"))
        .withColumn("waiting_rows", lit(waiting_rows).cast(LONG))
        .withColumns(
            {
                "outcome": lit(outcome),
                "failure": lit(failure and repr(failure)).cast(STRING),
            }
        )
    )
    store.finance_summary.replace(summary, [batch_date])


def build_provider_outcomes(
    new_payments: DataFrame, entries: DataFrame, report: DataFrame
) -> DataFrame:
    """Return one row per provider that appears in the day's batch or variance report."""
    provider_totals = new_payments.groupBy("provider_npi").agg(
        count("*").alias("claim_count"),
        total(AMOUNT).alias("batch_amount"),
        count_if(has_status(policy.SETTLED)).alias("settled_count"),
        count_if(has_status(policy.REJECTED)).alias("rejected_count"),
    )
    batch_columns = ["claim_count", "batch_amount", "settled_count", "rejected_count"]
    report_columns = ["paid_amount", "gl_amount", "variance_usd"]
    return (
        provider_totals.join(
            entries.select("provider_npi", "entry_seq"), "provider_npi", "left"
        )
        .join(report, "provider_npi", "full")
        .withColumns(coalesce_to_zero(*batch_columns, *report_columns))
        .fillna({"status": MATCHED})
        .select("provider_npi", "entry_seq", *batch_columns, *report_columns, "status")
    )
