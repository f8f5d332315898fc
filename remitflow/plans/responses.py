"""Jobs that apply processor responses to stored payments and queue those needing manual review."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from remitflow.functions.dates import utc_literal
from remitflow.operators.keyed import prefilter_by_keys
from remitflow.operators.payments import (
    STATE_COLUMNS,
    apply_responses,
    compute_state_changes,
    keyed_by_attempt,
    manual_review_queue,
    with_states,
)
from remitflow.plans.ingestion import get_next_increment, ingest_responses
from remitflow.plans.store import Store
from remitflow.session import materialize
from remitflow.sources.responses import accepted, faults, parse_files

log = logging.getLogger(__name__)

_RESPONSE_KEYS = ["file_id", "position"]


def apply_response_files(store: Store, files: DataFrame) -> None:
    """Update stored payments from response files, rewriting only the affected batch partitions.

    Pass all of a batch's files together, since the latest response among them takes precedence.
    """
    store.require_payments()
    responses = ingest_responses(store, files)
    if batch_dates := store.response_log.partitions_of(responses):
        payments = store.payments.read(batch_dates)
        _queue_manual_reviews(store, responses, payments)
        store.payments.replace(apply_responses(payments, responses))


def apply_new_responses(store: Store, responses: DataFrame) -> None:
    """Incrementally apply responses to stored payments, regardless of which were applied before.

    All responses are logged, and each referenced payment is recomputed from its full response history, so an
    out-of-order file cannot override a later response. Unchanged date partitions are not rewritten.
    """
    _append_to_response_log(store, responses)
    changed = _process_responses(store, responses).where(
        ~col("before").eqNullSafe(col("after"))
    )
    store.payments.merge(materialize(changed), with_states)


def sweep_responses(store: Store, files: DataFrame, run_time: datetime) -> None:
    """Apply the `files` not ingested by an earlier sweep, and log the resulting changes in `payment_changes`.

    A sweep commits its file list and then its changes, each in one atomic rename, before updating payments.
    If it is interrupted between these steps, the next sweep completes it first.
    """
    store.require_payments()
    _finish_last_sweep(store)
    sweep_no, new_files = get_next_increment(
        files, store.response_files_taken, "file_id"
    )
    parsed = materialize(parse_files(new_files))
    store.quarantined_responses.insert_absent(faults(parsed), _RESPONSE_KEYS)
    _append_to_response_log(store, accepted(parsed))
    audit_columns = {"swept_at": utc_literal(run_time), "sweep_no": lit(sweep_no)}
    store.response_files_taken.add_partitions(
        parsed.select("file_id", "batch_date").distinct().withColumns(audit_columns)
    )
    _finish_last_sweep(store)


def _finish_last_sweep(store: Store) -> None:
    sweep_no = max(store.response_files_taken.partitions(), default=None)
    if sweep_no is None or store.noted(f"swept/{sweep_no}"):
        return
    if sweep_no not in store.payment_changes.partitions():
        store.payment_changes.add_partitions(_get_sweep_changes(store, sweep_no))
    changes = store.payment_changes.read([sweep_no]).withColumnRenamed(
        "status_after", "payment_status"
    )
    states = changes.dropna(subset="payment_status").withColumn(
        "after", struct(*STATE_COLUMNS)
    )
    store.payments.merge(keyed_by_attempt(states), with_states)
    store.note(f"swept/{sweep_no}", "done")


def _get_sweep_changes(store: Store, sweep_no: int) -> DataFrame:
    files = store.response_files_taken.read([sweep_no])
    logged = prefilter_by_keys(
        store.response_log.read(store.response_log.partitions_of(files)),
        files,
        ["file_id"],
    )
    state_changes = _process_responses(
        store, materialize(logged.join(files, "file_id", "left_semi"))
    )
    before, after = col("before"), col("after")
    return state_changes.where(
        ~before.eqNullSafe(after) | (col("manual_reviews") > 0)
    ).select(
        utc_literal(files.first().swept_at).alias("swept_at"),
        col("payment_batch_date").alias("batch_date"),
        "claim_id",
        before["payment_status"].alias("status_before"),
        after["payment_status"].alias("status_after"),
        "after.settlement_date",
        "after.rejection_reason",
        "manual_reviews",
        lit(sweep_no).alias("sweep_no"),
    )


def _append_to_response_log(store: Store, responses: DataFrame) -> None:
    store.response_log.insert_absent(
        responses, _RESPONSE_KEYS, within=store.response_log.partitions_of(responses)
    )


def _process_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Queue any manual reviews and compute payment state changes for `responses`, which must already be logged."""
    batch_dates = store.response_log.partitions_of(responses)
    payments = store.payments.read(batch_dates)
    _queue_manual_reviews(store, responses, payments)
    return compute_state_changes(
        responses, store.response_log.read(batch_dates), payments
    )


def _queue_manual_reviews(
    store: Store, responses: DataFrame, payments: DataFrame
) -> None:
    reviews = materialize(manual_review_queue(responses, payments))
    if count := reviews.count():
        store.manual_reviews.insert_absent(reviews, _RESPONSE_KEYS)
        log.warning(
            "%d rejections need manual review; they are queued in %s",
            count,
            store.manual_reviews.path,
        )
