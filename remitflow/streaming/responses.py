"""Streaming jobs on the processor's response files: payment statuses, missed deadlines and rejection alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    some,
    when,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from remitflow.functions.dates import month_start, utc_literal, with_neighbouring_days
from remitflow.operators.accounts import attach_bank
from remitflow.operators.deadlines import get_submitted_runs
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.operators.payments import ATTEMPT_KEYS, keyed_by_attempt
from remitflow.plans.ingestion import ingest_responses
from remitflow.plans.responses import apply_new_responses
from remitflow.plans.store import Store
from remitflow.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    RESPONSE_FILES,
    STRING,
    UTC_TIMESTAMP,
    build_schema,
)
from remitflow.session import materialize
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources.responses import read_responses
from remitflow.streaming.runner import start

_RESPONSE_WATCH_SCHEMA = build_schema(
    claim_id=STRING,
    payment_batch_date=DATE,
    is_submitted=BOOLEAN,
    first_response_at=UTC_TIMESTAMP,
)
_FILE_COUNTS_SCHEMA = build_schema(
    file_id=LONG,
    received_at=UTC_TIMESTAMP,
    routing_number=STRING,
    response_count=LONG,
    rejection_count=LONG,
    received_on=DATE,
)
_PERIOD_COUNTS_SCHEMA = build_schema(
    period_start=UTC_TIMESTAMP,
    routing_number=STRING,
    response_count=LONG,
    rejection_count=LONG,
    month=DATE,
)


def start_status_updates(
    store: Store, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply response files to the store's payments as they arrive, and quarantine unparseable files."""
    store.require_payments()

    def process_batch(new_files: DataFrame, _: int) -> None:
        apply_new_responses(store, ingest_responses(store, new_files))

    return start(files, store, "status_updates", process_batch, every)


def _get_response_watch_table(store: Store) -> PartitionedTable:
    return store.table("response_watch", _RESPONSE_WATCH_SCHEMA, "payment_batch_date")


def start_response_watch(
    store: Store, payments: DataFrame, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each payment's first response time from the payment and response file streams.

    Both streams feed one aggregation by claim and batch date, so either side may arrive first.
    """

    def aggregate_by_attempt(df: DataFrame) -> DataFrame:
        return df.groupBy(*ATTEMPT_KEYS).agg(
            some("is_submitted").alias("is_submitted"),
            F.min("first_response_at").alias("first_response_at"),
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        submissions = batch_df.dropna(subset="claim_id").select(
            *ATTEMPT_KEYS, lit(True).alias("is_submitted")
        )
        responses = keyed_by_attempt(
            read_responses(batch_df.select(*RESPONSE_FILES.names))
        )
        response_times = responses.select(
            *ATTEMPT_KEYS, col("received_at").alias("first_response_at")
        )
        updates = materialize(union_by_name(submissions, response_times))
        _get_response_watch_table(store).merge(
            updates, lambda stored, new: aggregate_by_attempt(stored.unionByName(new))
        )

    return start(
        union_by_name(payments.select(*ATTEMPT_KEYS), files),
        store,
        "response_watch",
        process_batch,
        every,
    )


def find_response_timeouts(
    store: Store, runs: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the payments tracked by `start_response_watch` that had no response by their batch's deadline.

    If `as_of` is given, batches whose deadline has not passed by then are excluded.
    """
    deadlines = get_submitted_runs(runs).select(
        col("batch_date").alias("payment_batch_date"), "deadline"
    )
    if as_of:
        deadlines = deadlines.where(col("deadline") < utc_literal(as_of))
    first_response_at = col("first_response_at")
    outcome = when(first_response_at.isNull(), "UNANSWERED").when(
        first_response_at > col("deadline"), "ANSWERED_LATE"
    )
    return (
        skew_safe_join(
            _get_response_watch_table(store).read().where("is_submitted"),
            deadlines,
            ["payment_batch_date"],
            "inner",
        )
        .select(*ATTEMPT_KEYS, "deadline", first_response_at, outcome.alias("outcome"))
        .dropna(subset="outcome")
    )


def _get_period_counts_table(store: Store) -> PartitionedTable:
    return store.table("rejection_watch/periods", _PERIOD_COUNTS_SCHEMA, "month")


def start_rejection_watch(
    store: Store,
    files: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Count each bank's responses and rejections over 24-hour windows that slide every six hours.

    Per-bank counts are stored once per file. The windows containing a day's files extend at most one
    day in either direction, so only the counts in that range are reaggregated.
    """
    file_counts_table = store.table(
        "rejection_watch/files", _FILE_COUNTS_SCHEMA, "received_on"
    )

    def process_batch(new_files: DataFrame, _: int) -> None:
        file_counts = materialize(
            _count_responses_by_bank(
                materialize(read_responses(new_files)), payments, accounts
            )
        )
        partition_dates = file_counts_table.partitions_of(file_counts)
        file_counts_table.insert_absent(
            file_counts, ["file_id", "routing_number"], within=partition_dates
        )
        first_day = col("window.start").cast(DATE)
        last_day = window_time("window").cast(DATE)
        period_counts = (
            file_counts_table.read(with_neighbouring_days(partition_dates, 1))
            .groupBy(window("received_at", "24 hours", "6 hours"), "routing_number")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("response_count", "rejection_count")
                )
            )
            .withColumns(
                {
                    "period_start": col("window.start"),
                    "month": month_start(first_day),
                    "last_day": last_day,
                }
            )
            .where(
                first_day.isin(partition_dates) | col("last_day").isin(partition_dates)
            )
        )
        _get_period_counts_table(store).upsert(
            period_counts, ["period_start", "routing_number"]
        )

    return start(files, store, "rejection_watch", process_batch, every)


def _count_responses_by_bank(
    responses: DataFrame, payments: DataFrame, accounts: DataFrame
) -> DataFrame:
    batch_dates = [
        row.batch_date for row in responses.select("batch_date").distinct().collect()
    ]
    payees = payments.where(col("payment_batch_date").isin(batch_dates)).select(
        *ATTEMPT_KEYS, "provider_npi"
    )
    return (
        attach_bank(
            skew_safe_join(keyed_by_attempt(responses), payees, ATTEMPT_KEYS, "inner"),
            accounts,
        )
        .dropna(subset="routing_number")
        .groupBy("file_id", "received_at", "routing_number")
        .agg(
            count("*").alias("response_count"),
            count_if("is_rejection").alias("rejection_count"),
        )
        .withColumn("received_on", col("received_at").cast(DATE))
    )


def find_rejection_alerts(
    store: Store, min_rejections: int = 2, max_percent: int = 15
) -> DataFrame:
    """Return the windows from `start_rejection_watch` in which a bank breached the rejection count and rate thresholds."""
    rejection_count = col("rejection_count")
    should_alert = (rejection_count >= min_rejections) & (
        rejection_count * 100 > col("response_count") * max_percent
    )
    return _get_period_counts_table(store).read().where(should_alert).drop("month")
