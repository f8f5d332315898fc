"""Queries that build, validate and summarize ACH bank files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitflow.functions import identifiers
from remitflow.operators import ach, validation
from remitflow.operators.ordered import with_row_number
from remitflow.plans import bank_files
from remitflow.policy import EXAMPLE_ORIGINATOR, Originator
from remitflow.queries.common import (
    BATCH_DATE,
    InputSource,
    build_priced_batch,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.session import materialize
from remitflow.sources.bank_files import read_lines


def ach_batch_lines(
    spark: SparkSession,
    data_dir: InputSource,
    batch_date: date = BATCH_DATE,
    originator: Originator = EXAMPLE_ORIGINATOR,
) -> DataFrame:
    """Write the batch's fixed-width bank file, one entry per provider, and return its lines."""
    batch = materialize(build_priced_batch(resolve_inputs(spark, data_dir), batch_date))
    return bank_files.write_batch_files(
        create_scratch_store(spark, "bank-file"), batch, originator
    )


def rebuild_ach_files(
    spark: SparkSession,
    data_dir: InputSource,
    originator: Originator = EXAMPLE_ORIGINATOR,
) -> DataFrame:
    """Rebuild the bank file for each recorded batch and return a manifest of control totals and checksums."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "bank-files")
    return bank_files.rebuild_bank_files(
        store, inputs.payments, inputs.provider_accounts, originator
    )


def ach_preflight_checks(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """List the batch's entries that a bank would reject or that violate the record layout."""
    inputs = resolve_inputs(spark, data_dir)
    return validation.find_preflight_issues(
        ach.aggregate_provider_totals(build_priced_batch(inputs, batch_date)),
        inputs.provider_accounts,
    )


def provider_disbursements(
    spark: SparkSession, data_dir: InputSource, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Return the amount owed, claim ids and bank account for each provider in the batch."""
    entries = ach.build_entries_with_claim_ids(
        materialize(build_priced_batch(resolve_inputs(spark, data_dir), batch_date))
    )
    payee_columns = ["provider_npi", "entry_seq", "routing_number", "account_number"]
    return entries.select(
        *payee_columns, "claim_count", "total_amount", "total_cents", "claim_ids"
    )


def provider_remittances(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Write provider remittance documents listing the claims in each transfer."""
    return bank_files.write_remittances(
        create_scratch_store(spark, "remittances"),
        resolve_inputs(spark, data_dir).payments,
    )


def _load_recorded_claims(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    inputs = resolve_inputs(spark, data_dir)
    return ach.recorded_claims(inputs.payments, inputs.provider_accounts)


def ach_control_totals(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: compute the entry count and total cents for each recorded batch."""
    return ach.compute_control_totals(
        ach.aggregate_provider_totals(_load_recorded_claims(spark, data_dir))
    )


def ach_entry_sequence(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: number the entries in each recorded batch, ordered by their minimum claim id."""
    return ach.build_numbered_entries(_load_recorded_claims(spark, data_dir))


def ach_entry_records(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build the entry records for each recorded batch."""
    return ach.build_entry_lines(
        ach_entry_sequence(spark, data_dir), EXAMPLE_ORIGINATOR
    )


def _build_header_or_control_records(
    spark: SparkSession, data_dir: InputSource, record_type: str
) -> DataFrame:
    header_and_control_lines = ach.build_header_and_control_lines(
        ach_control_totals(spark, data_dir), EXAMPLE_ORIGINATOR
    )
    return header_and_control_lines.where(col("record_type") == record_type)


def ach_file_header(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build the file header for each recorded batch."""
    return _build_header_or_control_records(spark, data_dir, "1")


def ach_batch_header(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build the batch header for each recorded batch."""
    return _build_header_or_control_records(spark, data_dir, "5")


def ach_batch_control(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build the batch control record for each recorded batch."""
    return _build_header_or_control_records(spark, data_dir, "8")


def ach_file_control(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build the file control record for each recorded batch."""
    return _build_header_or_control_records(spark, data_dir, "9")


def ach_record_order(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: build all lines for each recorded batch, numbered in file order."""
    return ach.build_file_lines(ach_entry_sequence(spark, data_dir), EXAMPLE_ORIGINATOR)


def write_ach_files(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Bank file step: write each recorded batch and read its lines back, numbered in stored order."""
    store = create_scratch_store(spark, "bank-files")
    bank_files.write_batch_files(
        store, _load_recorded_claims(spark, data_dir), EXAMPLE_ORIGINATOR
    )
    written_lines = with_row_number(
        read_lines(spark, store.bank_file_folder), ["batch_date"], ["place"], "line_no"
    )
    return written_lines.select("batch_date", "line_no", "line")


def batch_file_keys(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the keys of each payment's bank file and its possible confirmation and rejection files."""
    batch_date = col("payment_batch_date")
    return resolve_inputs(spark, data_dir).payments.select(
        "claim_id",
        identifiers.bank_file_key(batch_date, EXAMPLE_ORIGINATOR.payer_tag).alias(
            "bank_file_key"
        ),
        identifiers.confirmation_key(batch_date).alias("confirmation_key"),
        identifiers.rejection_key(batch_date).alias("rejection_key"),
    )
