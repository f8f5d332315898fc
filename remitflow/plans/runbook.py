"""Read-only runbook checks to run against the store between payment days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from remitflow import policy
from remitflow.analytics.claim_audits import late_adjudications
from remitflow.functions.states import has_status
from remitflow.operators import ach, selection
from remitflow.operators.keyed import union_by_name
from remitflow.operators.reconciliation import filter_exceptions
from remitflow.operators.validation import find_preflight_issues
from remitflow.plans.reconciliation import reconcile_stored
from remitflow.plans.store import Store
from remitflow.schemas import AMOUNT, DATE, LEDGER_VARIANCE, STRING, build_schema
from remitflow.sources.tables import Inputs

CHECKS = ("MISMATCH", "LATE", "REJECTED", "DUPLICATE", "PREFLIGHT")
FINDINGS_SCHEMA = build_schema(
    check_name=STRING,
    batch_date=DATE,
    provider_npi=STRING,
    claim_id=STRING,
    finding=STRING,
    amount=LEDGER_VARIANCE,
)


def run_checks(
    store: Store,
    inputs: Inputs,
    paid_on: date,
    next_date: date,
    names: Iterable[str] = CHECKS,
) -> DataFrame:
    """Run the named checks (all by default) and return their findings with `FINDINGS_SCHEMA`.

    Payments and ledger lines are read from the store rather than from `inputs`.

    MISMATCH: providers whose payments on `paid_on` differ from the ledger.
    LATE: unpaid claims, from any date, adjudicated after that day's run had started.
    REJECTED: payments from `paid_on` that were rejected.
    DUPLICATE: claims staged more than once for `next_date`.
    PREFLIGHT: transfers for `next_date` that a bank would reject.
    """
    store.require_payments()
    payments = store.payments.read()
    claim_versions = inputs.adjudications
    accounts = inputs.provider_accounts
    mismatches = filter_exceptions(reconcile_stored(store, payments, [paid_on]))
    rejected = store.payments.read([paid_on]).where(has_status(policy.REJECTED))
    duplicates = selection.staged_duplicates(
        claim_versions, accounts, payments, next_date
    )
    next_batch = selection.filter_ready_to_pay(
        selection.select_batches(claim_versions, accounts, payments, [next_date])
    )
    preflight_issues = find_preflight_issues(
        ach.aggregate_provider_totals(next_batch), accounts
    )
    findings = {
        "MISMATCH": _with_finding_columns(
            mismatches, paid_on, col("status"), "variance_usd"
        ),
        "LATE": late_adjudications(claim_versions, payments, inputs.batch_runs),
        "REJECTED": _with_finding_columns(
            rejected, paid_on, col("rejection_reason"), AMOUNT
        ),
        "DUPLICATE": _with_finding_columns(
            duplicates, next_date, lit(None), "staged_amount"
        ),
        "PREFLIGHT": _with_finding_columns(
            preflight_issues, next_date, col("issue"), "total_amount"
        ),
    }
    return union_by_name(
        *(
            findings[name].withColumn("check_name", lit(name)).to(FINDINGS_SCHEMA)
            for name in names
        )
    )


def _with_finding_columns(
    df: DataFrame, batch_date: date, finding: Column, amount_column: str
) -> DataFrame:
    return df.withColumns(
        {
            "batch_date": lit(batch_date),
            "finding": finding,
            "amount": col(amount_column),
        }
    )
