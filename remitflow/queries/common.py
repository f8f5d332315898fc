"""Shared helpers for the built-in queries: default dates, scratch stores and common input DataFrames."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from remitflow.functions.dates import utc_literal
from remitflow.operators import selection
from remitflow.operators.reconciliation import filter_claim_payment_lines
from remitflow.plans.store import Store
from remitflow.session import new_temp_path
from remitflow.sources.ledger import read_entries
from remitflow.sources.tables import Inputs
from remitflow.streaming.runner import open_stream

# The quarter's last batch date and its scheduled run.
BATCH_DATE = date(2024, 3, 29)
RUN_ID = "scheduled__2024-03-29"
RUN_TIME = datetime(2024, 3, 29, 15)
# Cutoff by which all of the quarter's records and ledger pages have arrived.
BOOKS_CLOSED_AT = datetime(2024, 4, 15)

# A folder of Parquet tables or an existing `Inputs` instance, such as one with a store's current payments.
InputSource = str | Inputs


def resolve_inputs(spark: SparkSession, source: InputSource) -> Inputs:
    """Return a query's input tables from a folder path or an existing `Inputs` instance."""
    return source if isinstance(source, Inputs) else Inputs.from_folder(spark, source)


def feed(spark: SparkSession, source: InputSource, table: str) -> DataFrame:
    """Read an input table's files as a streaming DataFrame."""
    return open_stream(spark, resolve_inputs(spark, source).folder, table)


def inputs_as_of(inputs: Inputs, cutoff: datetime) -> Inputs:
    """Return `inputs` with only the claim versions adjudicated before `cutoff`."""
    return inputs.replacing(
        adjudications=inputs.adjudications.where(
            col("adjudicated_at") < utc_literal(cutoff)
        )
    )


def create_scratch_store(
    spark: SparkSession, purpose: str, key: bytes | None = None
) -> Store:
    """Create an empty store at a new temporary path on shared storage."""
    return Store(spark, new_temp_path(spark, purpose), key)


def build_priced_batch(inputs: Inputs, batch_date: date) -> DataFrame:
    """Return the priced claims that would be paid on `batch_date`, without storing them."""
    selected_claims = selection.select_batches(
        inputs.adjudications, inputs.provider_accounts, inputs.payments, [batch_date]
    )
    return selection.filter_ready_to_pay(selected_claims)


def load_ledger_lines(inputs: Inputs) -> DataFrame:
    """Load the dated claim payment lines from all ledger pages."""
    return filter_claim_payment_lines(read_entries(inputs.gl_pages))
