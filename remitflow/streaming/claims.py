"""Streaming jobs on the claim feed: intake, the payment queue, hourly liability and reprocessing bursts."""

from collections.abc import Callable
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lit, window
from pyspark.sql.streaming import StreamingQuery

from remitflow import schemas
from remitflow.functions.dates import hours, month_start, with_neighbouring_days
from remitflow.functions.findings import first_matching_check
from remitflow.functions.money import round_half_even, total
from remitflow.functions.states import is_payable
from remitflow.operators import selection
from remitflow.operators.accounts import attach_bank_details
from remitflow.operators.keyed import (
    first_per_key,
    skew_safe_join,
    prefilter_by_keys,
    union_by_name,
)
from remitflow.operators.versions import newest_versions
from remitflow.plans.store import Store
from remitflow.schemas import (
    ADJUDICATIONS,
    AMOUNT,
    DATE,
    INT,
    LONG,
    STRING,
    UTC_TIMESTAMP,
    build_schema,
)
from remitflow.sinks.change_log import ChangeLog
from remitflow.sinks.tables import PartitionedTable
from remitflow.streaming.runner import start

BURST_GAP_HOURS = 12
BURST_MIN_VERSIONS = 3

_ACCEPTED = "intake/accepted"
_SEEN_FOR_LIABILITY = "liability/seen"
_SEEN_FOR_BURSTS = "bursts/seen"
_HOURLY_KEYS = ["hour_start", "network_status"]
_HOURLY_METRICS = ["decision_count", "payable_count", "payable_amount"]

_LANDING_SCHEMA = build_schema(ADJUDICATIONS, batch_id=LONG, adjudication_date=DATE)
_QUARANTINE_SCHEMA = build_schema(ADJUDICATIONS, reason=STRING)
_QUEUE_SCHEMA = build_schema(
    ADJUDICATIONS,
    provider_routing_number=STRING,
    provider_account_number=STRING,
    log=INT,
)
_HOURLY_TOTALS_SCHEMA = build_schema(
    hour_start=UTC_TIMESTAMP,
    network_status=STRING,
    decision_count=LONG,
    payable_count=LONG,
    payable_amount=schemas.DOLLAR_TOTAL,
    batch_id=LONG,
    month=DATE,
)
_SPANS_SCHEMA = build_schema(
    claim_id=STRING,
    slot=UTC_TIMESTAMP,
    first_at=UTC_TIMESTAMP,
    last_at=UTC_TIMESTAMP,
    version_count=LONG,
    payable_count=LONG,
    log=INT,
)


def get_tables_with_member_ids(store: Store) -> list[PartitionedTable]:
    """Return the tables written by these streams that contain member IDs."""
    landing_tables = (
        _get_landing_table(store, name)
        for name in (_ACCEPTED, _SEEN_FOR_LIABILITY, _SEEN_FOR_BURSTS)
    )
    return [*landing_tables, get_quarantine_table(store), _get_queue_table(store)]


def compact(store: Store, payments: DataFrame) -> None:
    """Remove superseded rows from the queue and burst change logs, and paid claims from the queue.

    Stop both streams before calling this.
    """
    _get_queue_change_log(store).compact(
        lambda df: selection.filter_unpaid(df, payments)
    )
    _get_spans_change_log(store).compact()


def _start_adjudication_stream(
    adjudications: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    store.note_amount_type(adjudications)
    return start(adjudications, store, name, process_batch, every)


def _get_landing_table(store: Store, name: str) -> PartitionedTable:
    return store.table(
        name, store.with_amount_type(_LANDING_SCHEMA), "adjudication_date"
    )


def _append_new_rows(
    table: PartitionedTable, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Append the timestamped rows not already in `table`, and return the batch's partition dates.

    A duplicate has the same date as its original, so only those partitions are checked.
    """
    metadata_columns = {
        "adjudication_date": selection.adjudication_date(),
        "batch_id": lit(batch_id),
    }
    dated_df = batch_df.dropna(subset="adjudicated_at").withColumns(metadata_columns)
    partition_dates = table.partitions_of(dated_df)
    table.insert_absent(
        dated_df.distinct(), ADJUDICATIONS.names, within=partition_dates
    )
    return partition_dates


def start_intake(
    store: Store, adjudications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each distinct row of the feed exactly once, and quarantine incomplete rows with a reason."""
    quarantine_reason = first_matching_check(
        {
            "MISSING_TIME": col("adjudicated_at").isNull(),
            "MISSING_PROVIDER": col("provider_npi").isNull(),
            "MISSING_AMOUNT": is_payable() & col(AMOUNT).isNull(),
        }
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _append_new_rows(
            _get_landing_table(store, _ACCEPTED),
            batch_df.where(quarantine_reason.isNull()),
            batch_id,
        )
        invalid_df = (
            batch_df.withColumn("reason", quarantine_reason)
            .dropna(subset="reason")
            .distinct()
        )
        get_quarantine_table(store).insert_absent(invalid_df, ADJUDICATIONS.names)

    return _start_adjudication_stream(
        adjudications, store, "intake", process_batch, every
    )


def read_accepted_adjudications(store: Store) -> DataFrame:
    """Read the valid rows ingested by `start_intake`."""
    return _get_landing_table(store, _ACCEPTED).read().select(*ADJUDICATIONS.names)


def get_quarantine_table(store: Store) -> PartitionedTable:
    """Return the quarantine table written by `start_intake`."""
    return store.table(
        "quarantine/intake", store.with_amount_type(_QUARANTINE_SCHEMA), "reason"
    )


def _get_queue_table(store: Store) -> PartitionedTable:
    return store.table("payment_queue", store.with_amount_type(_QUEUE_SCHEMA), "log")


def _get_queue_change_log(store: Store) -> ChangeLog:
    return ChangeLog(_get_queue_table(store), newest_versions)


def start_payment_queue(
    store: Store,
    adjudications: DataFrame,
    accounts: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each claim's latest payable version with its bank details.

    Micro-batches read neither the queue nor the payments. A latest version that cannot be paid is stored
    but excluded from `read_queued_claims`, so that a late-arriving older version cannot replace it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _get_queue_change_log(store).append(
            attach_bank_details(
                selection.filter_payable(batch_df).dropna(subset="adjudicated_at"),
                accounts,
            )
        )

    return _start_adjudication_stream(
        adjudications, store, "payment_queue", process_batch, every
    )


def read_queued_claims(store: Store, payments: DataFrame) -> DataFrame:
    """Read and price the claims queued by `start_payment_queue` that are ready to pay and not in `payments`."""
    unpaid_claims = selection.filter_unpaid(
        _get_queue_change_log(store).read(), payments
    )
    return selection.filter_ready_to_pay(selection.price(unpaid_claims)).select(
        *schemas.PENDING_PAYMENTS.names
    )


def compute_hourly_totals(versions: DataFrame) -> DataFrame:
    """Compute decision count, payable count and payable amount by hour and network status from deduplicated rows."""
    return (
        versions.groupBy(window("adjudicated_at", "1 hour"), "network_status")
        .agg(
            count("*").alias("decision_count"),
            count_if(is_payable()).alias("payable_count"),
            total(round_half_even(AMOUNT), is_payable()).alias("payable_amount"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def _get_hourly_totals_table(store: Store) -> PartitionedTable:
    return store.table("liability/hours", _HOURLY_TOTALS_SCHEMA, "month")


def start_hourly_liability(
    store: Store, adjudications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the output of `compute_hourly_totals`.

    Late rows count toward their event-time hour, and duplicates are ignored. Only the rows inserted by
    the current micro-batch are aggregated. Each total stores the ID of the last micro-batch that
    updated it, so a replay does not double count.
    """
    seen_table = _get_landing_table(store, _SEEN_FOR_LIABILITY)
    totals_table = _get_hourly_totals_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_dates = _append_new_rows(seen_table, batch_df, batch_id)
        is_current_batch = col("batch_id") == batch_id
        stored = totals_table.read({day.replace(day=1) for day in partition_dates})
        increments = skew_safe_join(
            compute_hourly_totals(
                seen_table.read(partition_dates).where(is_current_batch)
            ),
            stored.where(is_current_batch),
            _HOURLY_KEYS,
            "left_anti",
        )
        grouped = union_by_name(
            stored, increments.withColumn("batch_id", lit(batch_id))
        ).groupBy(*_HOURLY_KEYS)
        updated_totals = grouped.agg(
            *(F.sum(name).alias(name) for name in _HOURLY_METRICS),
            F.max("batch_id").alias("batch_id"),
        )
        totals_table.replace(
            updated_totals.withColumn("month", month_start("hour_start"))
        )

    return _start_adjudication_stream(
        adjudications, store, "liability", process_batch, every
    )


def hourly_liability(store: Store) -> DataFrame:
    """Read the totals maintained by `start_hourly_liability`."""
    return (
        _get_hourly_totals_table(store).read().select(*_HOURLY_KEYS, *_HOURLY_METRICS)
    )


def _aggregate_spans(versions: DataFrame) -> DataFrame:
    """Aggregate deduplicated rows into one span per claim and tumbling window (`slot`).

    The window is as long as the burst gap, so a span's rows always belong to the same burst. This limits
    skew: a claim with millions of versions contributes at most two rows per day to its window partition.
    """
    windowed = versions.withColumn(
        "slot", window("adjudicated_at", f"{BURST_GAP_HOURS} hours")["start"]
    )
    return windowed.groupBy("claim_id", "slot").agg(
        F.min("adjudicated_at").alias("first_at"),
        F.max("adjudicated_at").alias("last_at"),
        count("*").alias("version_count"),
        count_if(is_payable()).alias("payable_count"),
    )


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Add `run`, a session ID shared by consecutive spans of a claim that are less than the burst gap apart."""
    claim_window = Window.partitionBy("claim_id").orderBy("first_at")
    is_new_session = col("first_at") >= lag("last_at").over(claim_window) + hours(
        BURST_GAP_HOURS
    )
    return spans.withColumn("run", is_new_session).withColumn(
        "run", count_if("run").over(claim_window)
    )


def _get_spans_change_log(store: Store) -> ChangeLog:
    def deduplicate_spans(spans: DataFrame) -> DataFrame:
        return first_per_key(spans, ["claim_id", "slot"], [desc("version_count")])

    return ChangeLog(
        store.table("bursts/spans", _SPANS_SCHEMA, "log"), deduplicate_spans
    )


def start_burst_detection(
    store: Store, adjudications: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Detect bursts: at least `BURST_MIN_VERSIONS` distinct rows of a claim, each within the burst gap of the last.

    Whether a row belongs to a burst depends only on rows within a day of it. Each micro-batch therefore reads
    only its own claims on nearby dates and appends the spans that belong to a burst, however long that burst is.
    """
    seen_table = _get_landing_table(store, _SEEN_FOR_BURSTS)
    padding_days = ceil(BURST_GAP_HOURS * (BURST_MIN_VERSIONS - 1) / 24)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nearby_versions = seen_table.read(
            with_neighbouring_days(
                _append_new_rows(seen_table, batch_df, batch_id), padding_days
            )
        )
        claim_ids = batch_df.select("claim_id").distinct()
        spans = _aggregate_spans(
            prefilter_by_keys(nearby_versions, batch_df, ["claim_id"])
        ).join(claim_ids, "claim_id", "left_semi")
        session_version_count = F.sum("version_count").over(
            Window.partitionBy("claim_id", "run")
        )
        sessions = _sessionize_spans(spans).withColumn("length", session_version_count)
        _get_spans_change_log(store).append(
            sessions.where(col("length") >= BURST_MIN_VERSIONS)
        )

    return _start_adjudication_stream(
        adjudications, store, "bursts", process_batch, every
    )


def read_reprocessing_bursts(store: Store) -> DataFrame:
    """Read the bursts detected by `start_burst_detection`."""
    count_aggs = (
        F.sum(name).alias(name) for name in ("version_count", "payable_count")
    )
    sessions = _sessionize_spans(_get_spans_change_log(store).read()).groupBy(
        "claim_id", "run"
    )
    return sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *count_aggs,
    ).drop("run")
