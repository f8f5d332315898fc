"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from remitflow.queries.common import (
    InputSource,
    feed,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.streaming import claims, ledger, records, responses


def stream_adjudication_intake(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Ingest adjudications exactly once, deduplicating redelivered rows and quarantining incomplete ones."""
    store = create_scratch_store(spark, "intake")
    claims.start_intake(
        store, feed(spark, data_dir, "adjudications")
    ).awaitTermination()
    return claims.read_accepted_adjudications(store)


def stream_pending_claims(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Update the queue of claims ready for payment as adjudications arrive."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "queue")
    adjudications = feed(spark, data_dir, "adjudications")
    claims.start_payment_queue(
        store, adjudications, inputs.provider_accounts
    ).awaitTermination()
    return claims.read_queued_claims(store, inputs.payments)


def stream_hourly_liability(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Aggregate approved amounts by hour so treasury can track liability ahead of the daily batch."""
    store = create_scratch_store(spark, "liability")
    claims.start_hourly_liability(
        store, feed(spark, data_dir, "adjudications")
    ).awaitTermination()
    return claims.hourly_liability(store)


def stream_reprocessing_bursts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Detect claims that are repeatedly re-adjudicated, the usual source of duplicates in a batch."""
    store = create_scratch_store(spark, "bursts")
    claims.start_burst_detection(
        store, feed(spark, data_dir, "adjudications")
    ).awaitTermination()
    return claims.read_reprocessing_bursts(store)


def stream_responses(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Apply confirmation and rejection files to the payments on arrival, with no cutoff for late data."""
    store = create_scratch_store(spark, "status-updates")
    store.adopt_payments(resolve_inputs(spark, data_dir).payments)
    responses.start_status_updates(
        store, feed(spark, data_dir, "response_files")
    ).awaitTermination()
    return store.payments.read()


def stream_confirmation_timeouts(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Monitor the payment and response streams and report payments with no response by the deadline."""
    store = create_scratch_store(spark, "response-watch")
    payments, files = (
        feed(spark, data_dir, table) for table in ("payments", "response_files")
    )
    responses.start_response_watch(store, payments, files).awaitTermination()
    return responses.find_response_timeouts(
        store, resolve_inputs(spark, data_dir).batch_runs
    )


def stream_rejection_alerts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Raise an alert when a bank's rejection rate exceeds the threshold over a 24-hour sliding window."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "rejection-watch")
    files = feed(spark, data_dir, "response_files")
    responses.start_rejection_watch(
        store, files, inputs.payments, inputs.provider_accounts
    ).awaitTermination()
    return responses.find_rejection_alerts(store)


def stream_gl_reconciliation(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Update the variance report incrementally as ledger pages arrive."""
    store = create_scratch_store(spark, "live-reconciliation")
    pages = feed(spark, data_dir, "gl_pages")
    ledger.start_reconciliation(
        store, pages, resolve_inputs(spark, data_dir).payments
    ).awaitTermination()
    return ledger.get_live_report_table(store).read()


def stream_payment_records(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Upsert the stream of payment records and corrections into a current-state table."""
    store = create_scratch_store(spark, "record-merge")
    records.start_record_merge(
        store, feed(spark, data_dir, "payment_records")
    ).awaitTermination()
    return records.record_states(store).read()
