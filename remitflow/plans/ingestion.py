"""Ingest processor responses and ledger pages, quarantining invalid records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from remitflow.functions.dates import utc_literal
from remitflow.operators.keyed import can_broadcast
from remitflow.plans.store import Store
from remitflow.session import materialize
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources import ledger, responses


def filter_new_documents(
    documents: DataFrame, ingested: DataFrame, key: str
) -> DataFrame:
    """Return the `documents` whose 64-bit `key` is not in `ingested`.

    New keys are computed from the key column alone, and their range is pushed down to the scan. Document bodies
    are shuffled only if there are too many new keys to broadcast.
    """
    new_keys = materialize(
        documents.select(key).distinct().join(ingested, key, "left_anti")
    )
    min_key, max_key = new_keys.agg(F.min(key), F.max(key)).first()
    candidates = documents.where(col(key).between(min_key, max_key))
    return candidates.join(
        broadcast(new_keys) if can_broadcast(new_keys) else new_keys, key, "left_semi"
    )


def get_next_increment(
    documents: DataFrame, ingested: PartitionedTable, key: str
) -> tuple[int, DataFrame]:
    """Return the next partition number of the `ingested` tracking table and the documents not yet in it."""
    partitions = ingested.partitions()
    return (
        (partitions[-1] + 1, filter_new_documents(documents, ingested.read(), key))
        if partitions
        else (1, documents)
    )


def ingest_responses(store: Store, files: DataFrame) -> DataFrame:
    """Parse response files once, quarantine invalid records and return the valid responses."""
    parsed = materialize(responses.parse_files(files))
    store.quarantined_responses.insert_absent(
        responses.faults(parsed), ["file_id", "position"]
    )
    return responses.accepted(parsed)


def load_gl_entries(store: Store, pages: DataFrame, run_time: datetime) -> None:
    """Append the ledger lines from pages not yet ingested, and quarantine invalid pages.

    Pages are marked as ingested last, in one atomic rename. An interrupted load is retried without adding duplicates.
    """
    load_no, new_pages = get_next_increment(pages, store.ledger_pages_taken, "page_id")
    parsed = materialize(ledger.parse_pages(new_pages))
    lines = ledger.accepted(parsed)
    entries = store.gl_entries
    store.quarantined_pages.insert_absent(ledger.faults(parsed), ["page_id"])
    entries.insert_absent(
        lines,
        ["page_id", "position"],
        entries.partitions_of(lines) if entries.exists() else [],
    )
    ingested_pages = parsed.groupBy("page_id", "accounting_date").agg(
        count("position").alias("new_lines"),
        (count("reason") > 0).alias("is_quarantined"),
    )
    audit_columns = {"loaded_at": utc_literal(run_time), "load_no": lit(load_no)}
    store.ledger_pages_taken.add_partitions(ingested_pages.withColumns(audit_columns))


def ingest_debits(store: Store, page_debits: DataFrame) -> DataFrame:
    """Quarantine the invalid rows in the output of `aggregate_page_debits` and return the valid debits."""
    page_debits = materialize(page_debits)
    is_invalid = col("fault").isNotNull()
    store.quarantined_pages.insert_absent(
        page_debits.where(is_invalid).select("fault.*"), ["page_id"]
    )
    return page_debits.where(~is_invalid).drop("fault")
