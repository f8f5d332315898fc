"""Incrementally update the variance report as ledger pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from remitflow.functions.money import ledger_total, total
from remitflow.operators.keyed import union_by_name
from remitflow.operators.reconciliation import (
    PROVIDER_DAY_KEYS,
    classify_variances,
    filter_reconcilable_payments,
    aggregate_page_debits,
)
from remitflow.plans.ingestion import ingest_debits
from remitflow.plans.store import Store
from remitflow.schemas import AMOUNT, VARIANCES
from remitflow.session import using_settings
from remitflow.sinks.tables import PartitionedTable
from remitflow.streaming.runner import start

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_live_report_table(store: Store) -> PartitionedTable:
    """Return the report table maintained by `start_reconciliation`."""
    return store.table("live_variance_report", VARIANCES, "payment_date")


def start_reconciliation(
    store: Store, pages: DataFrame, payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Refresh the report's paid totals from `payments`, then stream its ledger totals from `pages`.

    The state is small relative to the ledger lines, so it uses Spark's state store: the page IDs seen and
    a running total per date and provider. Each micro-batch emits only the totals that changed.
    Pages can be arbitrarily late, so state is never evicted and is stored in RocksDB instead of on the heap.
    """
    report = get_live_report_table(store)
    report.replace(
        _merge_paid_totals(report.read(), filter_reconcilable_payments(payments))
    )

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        totals = ingest_debits(store, updated_totals).withColumnRenamed(
            "accounting_date", "payment_date"
        )
        report.merge(totals, _merge_ledger_totals)

    with using_settings(pages.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start(
            aggregate_page_debits(pages), store, "reconciliation", process_batch, every
        )


def _merge_paid_totals(stored: DataFrame, payments: DataFrame) -> DataFrame:
    grouped = union_by_name(
        stored, payments.withColumnRenamed("payment_batch_date", "payment_date")
    ).groupBy(*PROVIDER_DAY_KEYS)
    return classify_variances(
        grouped.agg(
            total(AMOUNT).alias("paid_amount"),
            ledger_total("gl_amount").alias("gl_amount"),
        )
    )


def _merge_ledger_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    grouped = union_by_name(stored, totals).groupBy(*PROVIDER_DAY_KEYS)
    gl_amount = coalesce(F.max("entered_debit"), F.max("gl_amount"))
    return classify_variances(
        grouped.agg(
            total("paid_amount").alias("paid_amount"), gl_amount.alias("gl_amount")
        )
    )
