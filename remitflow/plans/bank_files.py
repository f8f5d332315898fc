"""Jobs that produce bank files and remittance documents outside the daily run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from remitflow.errors import ControlMismatchError
from remitflow.functions.identifiers import bank_file_key
from remitflow.functions.money import coalesce_to_zero
from remitflow.operators import ach
from remitflow.operators.accounts import ACCOUNT, ROUTING
from remitflow.operators.keyed import require_unique
from remitflow.operators.remittances import PAGE_SIZE, build_remittance_pages
from remitflow.plans.store import Store
from remitflow.policy import Originator
from remitflow.session import materialize
from remitflow.sinks.bank_files import drafted_bank_files, write_bank_files
from remitflow.sources.bank_files import audit_files, compute_checksums


def write_batch_files(
    store: Store, batch: DataFrame, originator: Originator
) -> DataFrame:
    """Write the bank files for priced claims and return their lines. Raise if the batch has duplicate claims."""
    require_unique(batch, "claim_id")
    lines = ach.build_file_lines(
        materialize(ach.build_numbered_entries(batch)), originator
    )
    write_bank_files(lines, store.bank_file_folder, originator.payer_tag)
    return lines


def rebuild_bank_files(
    store: Store, payments: DataFrame, accounts: DataFrame, originator: Originator
) -> DataFrame:
    """Rebuild the file for every recorded batch, read each back to validate it, and return the saved manifest.

    Payments whose provider currently has no usable account are excluded and quarantined.
    """
    claims = ach.recorded_claims(payments, accounts, "left")
    has_account = col(ROUTING).isNotNull()
    unmatched_claims = (
        claims.where(~has_account)
        .drop(ROUTING, ACCOUNT)
        .withColumn("reason", lit("NO_USABLE_ACCOUNT"))
    )
    skipped = store.save("quarantine/rebuilt_payments", unmatched_claims)

    entries = materialize(ach.build_numbered_entries(claims.where(has_account)))
    lines = ach.build_file_lines(entries, originator)
    with drafted_bank_files(
        lines, store.bank_file_folder, originator.payer_tag
    ) as staged_files:
        files = materialize(
            audit_files(staged_files, entries, originator).join(
                compute_checksums(staged_files), "batch_date", "left"
            )
        )
        mismatched_dates = [
            str(row.batch_date) for row in files.where(~col("is_sound")).collect()
        ]
        if mismatched_dates:
            raise ControlMismatchError(
                f"rebuilt files differ from their entries: {sorted(mismatched_dates)}"
            )

    claim_counts = entries.groupBy("batch_date").agg(
        F.sum("claim_count").alias("claim_count")
    )
    skip_counts = skipped.groupBy("batch_date").agg(count("*").alias("skipped_claims"))
    manifest = (
        files.join(claim_counts, "batch_date")
        .join(skip_counts, "batch_date", "left")
        .withColumns(coalesce_to_zero("skipped_claims"))
        .withColumn("file_key", bank_file_key(col("batch_date"), originator.payer_tag))
    )
    columns = [
        "file_key",
        "claim_count",
        "entry_count",
        "total_cents",
        "skipped_claims",
        "content_sha256",
    ]
    return store.save("ach_manifest", manifest.select("batch_date", *columns))


def write_remittances(
    store: Store, payments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write remittance pages as JSON Lines partitioned by date, and return the pages without their claims.

    Only the partitions for dates in `payments` are overwritten.
    """
    pages = materialize(build_remittance_pages(payments, page_size))
    documents = pages.withColumn("date", col("payment_batch_date")).hint(
        "rebalance", "date"
    )
    writer = documents.write.partitionBy("date").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.json(store.path("remittances"), mode="overwrite")
    return pages.drop("claims")
