"""Queries on the payment processor's confirmations and rejections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitflow.analytics import payment_audits
from remitflow.functions.dates import utc_literal
from remitflow.functions.identifiers import CONFIRMATIONS, REJECTIONS
from remitflow.operators import deadlines, payments
from remitflow.plans import ingestion
from remitflow.plans.responses import apply_response_files, sweep_responses
from remitflow.queries.common import (
    BOOKS_CLOSED_AT,
    InputSource,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.sources.responses import (
    confirmations,
    filter_files_by_kind,
    read_responses,
    rejections,
)


def read_confirmations(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Parse confirmation files into one row per settled claim, quarantining malformed input."""
    files = filter_files_by_kind(
        resolve_inputs(spark, data_dir).response_files, CONFIRMATIONS
    )
    return confirmations(
        ingestion.ingest_responses(create_scratch_store(spark, "confirmations"), files)
    )


def read_rejections(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Parse rejection files into one row per rejected claim, quarantining malformed input."""
    files = filter_files_by_kind(
        resolve_inputs(spark, data_dir).response_files, REJECTIONS
    )
    return rejections(
        ingestion.ingest_responses(create_scratch_store(spark, "rejections"), files)
    )


def apply_responses(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Apply all response files to a stored copy of the payments, marking them settled or rejected."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "responses")
    store.adopt_payments(inputs.payments)
    apply_response_files(store, inputs.response_files)
    return store.payments.read()


def response_sweep(
    spark: SparkSession,
    data_dir: InputSource,
    sweep_times: Sequence[datetime] = (
        datetime(2024, 3, 1),
        datetime(2024, 3, 27),
        BOOKS_CLOSED_AT,
    ),
) -> DataFrame:
    """Incrementally apply response files at each sweep time, logging each payment changed or queued for review."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "sweeps")
    store.adopt_payments(inputs.payments)
    for sweep_time in sweep_times:
        sweep_responses(
            store,
            inputs.response_files.where(col("received_at") < utc_literal(sweep_time)),
            sweep_time,
        )
    return store.payment_changes.read().drop("sweep_no")


def manual_review_queue(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List the rejections whose codes require manual review, each joined to the affected payment."""
    inputs = resolve_inputs(spark, data_dir)
    rejection_responses = rejections(
        read_responses(filter_files_by_kind(inputs.response_files, REJECTIONS))
    )
    return payments.manual_review_queue(rejection_responses, inputs.payments)


def manual_review_aging(
    spark: SparkSession, data_dir: InputSource, as_of: datetime = BOOKS_CLOSED_AT
) -> DataFrame:
    """Build an aging report of rejections that require manual review, closing those whose claim was paid again."""
    inputs = resolve_inputs(spark, data_dir)
    rejection_responses = read_responses(
        filter_files_by_kind(inputs.response_files, REJECTIONS)
    )
    return payment_audits.manual_review_aging(
        rejection_responses, inputs.payments, inputs.payment_records, as_of
    )


def response_exceptions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report responses that match no payment, reference the wrong batch, conflict or are duplicated."""
    inputs = resolve_inputs(spark, data_dir)
    return payment_audits.response_exceptions(
        read_responses(inputs.response_files), inputs.payments
    )


def unanswered_payments(
    spark: SparkSession, data_dir: InputSource, as_of: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Classify payments still in SUBMITTED status by cause: response not applied or no response received."""
    inputs = resolve_inputs(spark, data_dir)
    return payment_audits.find_unanswered_payments(
        inputs.payments, read_responses(inputs.response_files), as_of
    )


def response_file_arrivals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report whether each batch's confirmation arrived by the deadline and how many files arrived late."""
    inputs = resolve_inputs(spark, data_dir)
    return deadlines.summarize_response_arrivals(
        inputs.batch_runs, inputs.response_files
    )


def json_field_defaults(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Response step: parse confirmations and rejections into typed rows, defaulting missing codes and invalid dates."""
    return read_responses(resolve_inputs(spark, data_dir).response_files)


def apply_confirmations(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Response step: return the payments with only confirmations applied."""
    inputs = resolve_inputs(spark, data_dir)
    files = filter_files_by_kind(inputs.response_files, CONFIRMATIONS)
    return payments.apply_responses(inputs.payments, read_responses(files))


def apply_rejections(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Response step: return the payments with only rejections applied."""
    inputs = resolve_inputs(spark, data_dir)
    files = filter_files_by_kind(inputs.response_files, REJECTIONS)
    return payments.apply_responses(inputs.payments, read_responses(files))
