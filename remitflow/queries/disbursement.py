"""Disbursement queries: the daily payment cycle, backfill, restart recovery and payment recording."""

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from remitflow.errors import BatchHeldError
from remitflow.functions import identifiers
from remitflow.functions.dates import utc_literal
from remitflow.operators import payments
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.plans.disbursement import Disbursement, catch_up, record_batch
from remitflow.plans.payment_day import run_payment_day
from remitflow.plans.reissue import Reissue
from remitflow.plans.runbook import CHECKS, run_checks
from remitflow.plans.store import Store
from remitflow.policy import EXAMPLE_ORIGINATOR
from remitflow.queries.common import (
    BATCH_DATE,
    RUN_ID,
    RUN_TIME,
    InputSource,
    inputs_as_of,
    build_priced_batch,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.schemas import AMOUNT
from remitflow.session import new_temp_path, materialize


def daily_payment_cycle(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = BATCH_DATE,
    run_id: str = RUN_ID,
    run_at: datetime = RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one daily payment cycle: claim selection, ACH file, bank responses and ledger reconciliation."""
    store = Store(spark, output_dir or new_temp_path(spark, "payment-day"))
    return run_payment_day(
        store,
        resolve_inputs(spark, data_dir),
        batch_date,
        run_id,
        run_at,
        EXAMPLE_ORIGINATOR,
    )


def disbursement_catch_up(
    spark: SparkSession,
    data_dir: InputSource,
    start: date = BATCH_DATE,
    end: date = date(2024, 4, 5),
    run_at: datetime = datetime(2024, 4, 5, 15),
) -> DataFrame:
    """Backfill the batch dates missed during an outage, paying each claim in its earliest eligible batch."""
    backfilled = catch_up(
        create_scratch_store(spark, "catch-up"),
        resolve_inputs(spark, data_dir),
        start,
        end,
        run_at,
        EXAMPLE_ORIGINATOR,
    )
    return backfilled.drop("payment_status", "settlement_date", "rejection_reason")


def disbursement_restart(
    spark: SparkSession,
    data_dir: InputSource,
    started_at: datetime = datetime(2024, 3, 29, 14),
    resumed_at: datetime = datetime(2024, 3, 29, 15),
) -> DataFrame:
    """Simulate a crash between recording a batch and writing its file, then resume and reconcile file and table.

    The resumed run recovers its state from the store alone. It sees newer claims but keeps the batch as first priced.
    """
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "restart")
    store.adopt_payments(inputs.payments)
    interrupted_run = Disbursement(store, [started_at.date()])
    interrupted_run.price(
        inputs_as_of(inputs, started_at).adjudications, inputs.provider_accounts, RUN_ID
    )
    interrupted_run.record(started_at)

    resumed_run = Disbursement(Store(spark, store.root), [started_at.date()])
    resumed_run.run(inputs, RUN_ID, resumed_at, EXAMPLE_ORIGINATOR)
    return resumed_run.released_against_recorded(EXAMPLE_ORIGINATOR).drop("batch_date")


def held_batch_release(
    spark: SparkSession,
    data_dir: InputSource,
    late_run: tuple[datetime, datetime] = (
        datetime(2024, 3, 29, 20, 50),
        datetime(2024, 3, 29, 21),
    ),
    next_run: tuple[datetime, datetime] = (
        datetime(2024, 4, 1, 14),
        datetime(2024, 4, 1, 14, 30),
    ),
    released_at: datetime = datetime(2024, 4, 1, 15),
) -> DataFrame:
    """Hold a batch that misses the cutoff, send the next batch, then release the held one and return their payments.

    `late_run` and `next_run` are (claim selection time, planned send time) tuples.
    """
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "held-batch")
    store.adopt_payments(inputs.payments)
    for started_at, send_at in (late_run, next_run):
        batch_date, snapshot = started_at.date(), inputs_as_of(inputs, started_at)
        with suppress(BatchHeldError):
            Disbursement(store, [batch_date]).run(
                snapshot, f"scheduled__{batch_date}", send_at, EXAMPLE_ORIGINATOR
            )
    batch_dates = [late_run[0].date(), next_run[0].date()]
    Disbursement(Store(spark, store.root), batch_dates).send(
        released_at, EXAMPLE_ORIGINATOR
    )
    return union_by_name(
        *(_get_sent_payments(store, batch_date) for batch_date in batch_dates)
    )


def _get_sent_payments(store: Store, day: date) -> DataFrame:
    batch = Disbursement(store, [day])
    sent_payments = batch.recorded_payments().join(
        batch.released_against_recorded(EXAMPLE_ORIGINATOR), "provider_npi"
    )
    release_columns = lit(batch.was_held(day)).alias("was_held"), utc_literal(
        batch.sent_at(day)
    ).alias("sent_at")
    return sent_payments.select(
        "claim_id",
        "provider_npi",
        AMOUNT,
        "payment_batch_date",
        "ach_batch_id",
        *release_columns,
        "entry_seq",
    )


def netted_ach_file(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = BATCH_DATE,
    run_id: str = RUN_ID,
    run_at: datetime = RUN_TIME,
) -> DataFrame:
    """Send the daily batch net of provider debts, and return the ACH file lines with each provider's balance."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "netted-batch")
    store.adopt_payments(inputs.payments)
    batch = Disbursement(store, [batch_date], net_debts=True)
    batch.run(inputs, run_id, run_at, EXAMPLE_ORIGINATOR)
    lines = batch.netted_lines(EXAMPLE_ORIGINATOR)
    return lines.select(
        "line_no", "provider_npi", "line", "net_amount", "debt_before", "debt_after"
    )


def reissue_batch(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = date(2024, 4, 8),
    run_id: str = "manual__2024-04-08",
    run_at: datetime = datetime(2024, 4, 8, 14),
) -> DataFrame:
    """Reissue eligible returned payments in a separate batch, and report why the rest were not reissued."""
    reissue = Reissue(create_scratch_store(spark, "reissue"), batch_date)
    reissue.run(resolve_inputs(spark, data_dir), run_id, run_at, EXAMPLE_ORIGINATOR)
    return reissue.outcomes(EXAMPLE_ORIGINATOR)


def live_runbook_checks(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = BATCH_DATE,
    next_date: date = date(2024, 4, 1),
    checks: tuple[str, ...] = CHECKS,
) -> DataFrame:
    """Run a daily payment cycle, then check the live payments table for issues to resolve before the next batch."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "checks")
    run_payment_day(
        store,
        inputs,
        batch_date,
        f"scheduled__{batch_date}",
        RUN_TIME,
        EXAMPLE_ORIGINATOR,
    )
    return run_checks(store, inputs, batch_date, next_date, checks)


def record_submissions(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Insert the daily batch as submitted, replay it idempotently under a manual run ID, and return the table."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "submissions")
    store.adopt_payments(inputs.payments)
    batch = materialize(build_priced_batch(inputs, batch_date))
    for run_id in (f"scheduled__{batch_date}", f"manual__{batch_date}"):
        record_batch(store, payments.with_batch_id(batch, run_id))
    return store.payments.read()


def batch_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Summarize each run for finance with its batch ID, claim count, total amount and subject line."""
    inputs = resolve_inputs(spark, data_dir)
    return payments.build_batch_summaries(inputs.batch_runs, inputs.payments)


def submission_rows(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = BATCH_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Recording step: build the rows to insert into the payments table for the daily batch."""
    return payments.submission_rows(
        payments.with_batch_id(
            build_priced_batch(resolve_inputs(spark, data_dir), batch_date), run_id
        )
    )


def ach_batch_id(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Recording step: return each payment's stored batch ID and the ID derived from its batch date's run."""
    inputs = resolve_inputs(spark, data_dir)
    runs = inputs.batch_runs.select(
        col("batch_date").alias("payment_batch_date"),
        identifiers.ach_batch_id(col("batch_date"), col("run_id")).alias(
            "run_batch_id"
        ),
    )
    return skew_safe_join(
        inputs.payments.select(*payments.ATTEMPT_KEYS, "ach_batch_id"),
        runs,
        ["payment_batch_date"],
    )
