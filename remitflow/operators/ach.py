"""Build ACH file lines from priced claims, for any number of batch dates at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from remitflow.functions import ach_records
from remitflow.functions.money import to_cents, total
from remitflow.operators.accounts import (
    ACCOUNT,
    ROUTING,
    attach_bank_details,
    filter_usable_accounts,
)
from remitflow.operators.ordered import with_row_number
from remitflow.policy import Originator
from remitflow.schemas import AMOUNT


def recorded_claims(
    payments: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Rebuild priced claims from recorded payments. Bank details are not stored, so current usable ones are joined."""
    recorded = payments.select(
        "claim_id",
        "provider_npi",
        AMOUNT,
        col("payment_batch_date").alias("batch_date"),
    )
    return attach_bank_details(recorded, filter_usable_accounts(accounts), how)


def aggregate_provider_totals(claims: DataFrame) -> DataFrame:
    """Aggregate claims into one transfer per batch date and provider, using the account on the lowest claim id."""
    transfers = claims.groupBy("batch_date", "provider_npi").agg(
        F.min(struct("claim_id", ROUTING, ACCOUNT)).alias("first"),
        count("*").alias("claim_count"),
        total(AMOUNT).alias("total_amount"),
    )
    first_claim = col("first")
    return transfers.withColumns(
        {
            "total_cents": to_cents(col("total_amount")),
            "first_claim_id": first_claim["claim_id"],
            "routing_number": first_claim[ROUTING],
            "account_number": first_claim[ACCOUNT],
        }
    ).drop("first")


def build_numbered_entries(claims: DataFrame) -> DataFrame:
    """Return provider totals with `entry_seq`, which orders each file's providers by lowest claim id."""
    return with_entry_seq(aggregate_provider_totals(claims), sized_by=claims)


def with_entry_seq(
    transfers: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add `entry_seq` to rows from `aggregate_provider_totals`."""
    return with_row_number(
        transfers, ["batch_date"], ["first_claim_id"], "entry_seq", sized_by=sized_by
    )


def build_entries_with_claim_ids(claims: DataFrame) -> DataFrame:
    """Return numbered entries with each transfer's sorted `claim_ids`.

    Each array must fit in a single task's memory, so ACH file generation never uses this. The
    paginated remittance documents provide the same information for providers of any size.
    """
    keys = ["batch_date", "provider_npi"]
    sorted_claim_ids = flatten(sort_array(collect_list("claim_ids"))).alias("claim_ids")
    return build_numbered_entries(claims).join(
        build_sorted_claim_chunks(claims).groupBy(*keys).agg(sorted_claim_ids), keys
    )


def build_sorted_claim_chunks(claims: DataFrame) -> DataFrame:
    """Split each transfer's `claim_ids` into sorted, non-overlapping chunks, so skewed providers sort in parallel."""
    partitioned = claims.repartitionByRange("batch_date", "provider_npi", "claim_id")
    chunks = partitioned.withColumn("run", spark_partition_id()).groupBy(
        "batch_date", "provider_npi", "run"
    )
    return chunks.agg(sort_array(collect_list("claim_id")).alias("claim_ids"))


def compute_control_totals(entries: DataFrame) -> DataFrame:
    """Compute the entry count and total cents for each batch date's file."""
    return entries.groupBy("batch_date").agg(
        count("*").alias("entry_count"), F.sum("total_cents").alias("total_cents")
    )


def entry_line_no() -> Column:
    """Return a numbered entry's line number within its file."""
    return (col("entry_seq") + ach_records.HEADER_LINES).alias("line_no")


def build_entry_lines(entries: DataFrame, originator: Originator) -> DataFrame:
    """Format numbered entries as ACH entry detail records."""
    payee = ach_records.entry_payee(col("routing_number"), col("account_number"))
    record = ach_records.entry(payee, col("total_cents"), col("entry_seq"), originator)
    return _format_lines(entries, entry_line_no(), record)


def build_header_and_control_lines(
    totals: DataFrame, originator: Originator
) -> DataFrame:
    """Build each file's two header and two control records from the output of `compute_control_totals`."""
    batch_date = col("batch_date")
    entry_count = col("entry_count")
    total_cents = col("total_cents")
    records = array(
        ach_records.file_header(batch_date, originator),
        ach_records.batch_header(batch_date, originator),
        ach_records.batch_control(entry_count, total_cents, originator),
        ach_records.file_control(entry_count, total_cents),
    )
    exploded = totals.select("*", posexplode(records).alias("place", "record"))
    entry_offset = when(
        col("place") >= ach_records.HEADER_LINES, entry_count
    ).otherwise(0)
    return _format_lines(exploded, col("place") + 1 + entry_offset, col("record"))


def build_file_lines(entries: DataFrame, originator: Originator) -> DataFrame:
    """Build all ACH file lines, numbered from 1 per batch date. Dates with no entries produce no lines."""
    return build_header_and_control_lines(
        compute_control_totals(entries), originator
    ).unionByName(build_entry_lines(entries, originator))


def _format_lines(df: DataFrame, line_no: Column, record: Column) -> DataFrame:
    lines = df.select("batch_date", line_no.alias("line_no"), record.alias("line"))
    return lines.select(
        "batch_date", "line_no", substring("line", 1, 1).alias("record_type"), "line"
    )
