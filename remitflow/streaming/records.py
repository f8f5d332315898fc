"""Merge the feed of payment records and corrections into a current-state table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from remitflow.operators.fact import RECORD_STATE_COLUMNS
from remitflow.operators.keyed import latest_row_struct
from remitflow.operators.payments import ATTEMPT_KEYS
from remitflow.plans.store import Store
from remitflow.schemas import PAYMENT_RECORDS, UTC_TIMESTAMP, build_schema
from remitflow.sinks.tables import PartitionedTable
from remitflow.streaming.runner import start

_STATE_SCHEMA = build_schema(PAYMENT_RECORDS, first_recorded_at=UTC_TIMESTAMP)


def record_states(store: Store) -> PartitionedTable:
    """Return the current-state table maintained by `start_record_merge`."""
    return store.table("record_states", _STATE_SCHEMA, "payment_batch_date")


def start_record_merge(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each claim and batch date, preserving the timestamp of the earliest record."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_states(store).merge(
            batch_df.withColumn("first_recorded_at", col("recorded_at")),
            _merge_payment_states,
        )

    return start(records, store, "record_merge", process_batch, every)


def _merge_payment_states(stored: DataFrame, new: DataFrame) -> DataFrame:
    attempts = stored.unionByName(new).groupBy(*ATTEMPT_KEYS)
    merged = attempts.agg(
        latest_row_struct("recorded_at", RECORD_STATE_COLUMNS).alias("latest"),
        F.min("first_recorded_at").alias("first_recorded_at"),
    )
    return merged.select(*ATTEMPT_KEYS, "latest.*", "first_recorded_at")
