"""Storage for job tables, bank files and progress markers under a single root folder."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from remitflow import schemas
from remitflow.errors import RemitflowError
from remitflow.filesystem import Folder
from remitflow.operators.privacy import (
    ENCRYPTED_MEMBER,
    MEMBER,
    decrypt_columns,
    encrypt_columns,
)
from remitflow.plans.key_history import KeyHistory
from remitflow.session import materialize
from remitflow.sinks.encrypted import EncryptedTable
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources.tables import Inputs

_PAYMENTS_ADOPTED_MARKER = "payments_adopted"
_AMOUNT_TYPE_MARKER = "fact_amount_type"


class _Table:
    """Descriptor for a partitioned table at a fixed path relative to the store root."""

    def __init__(self, name: str, schema: StructType, partition_column: str):
        self._layout = (name, schema, partition_column)

    def __get__(self, store: "Store", owner: type | None = None) -> PartitionedTable:
        return store.table(*self._layout)


class Store:
    """All job output under one root folder. Each table supports only one writer at a time.

    A store first opened with a `key` encrypts all member ids and can only be reopened with that key.
    """

    payments = _Table("payments", schemas.PAYMENTS, "payment_batch_date")
    priced_batches = _Table("priced_batches", schemas.PRICED_BATCHES, "batch_date")
    provider_debts = _Table("provider_debts", schemas.PROVIDER_DEBTS, "batch_date")
    reissues = _Table("reissues", schemas.REISSUES, "batch_date")
    payment_records = _Table(
        "payment_records", schemas.PAYMENT_RECORDS, "payment_batch_date"
    )
    response_log = _Table("response_log", schemas.RESPONSES, "batch_date")
    response_files_taken = _Table(
        "response_files_taken", schemas.PROCESSED_RESPONSE_FILES, "sweep_no"
    )
    payment_changes = _Table("payment_changes", schemas.PAYMENT_CHANGES, "sweep_no")
    manual_reviews = _Table("manual_reviews", schemas.MANUAL_REVIEWS, "rejection_code")
    gl_entries = _Table("gl_entries", schemas.GL_ENTRIES, "accounting_date")
    ledger_pages_taken = _Table(
        "ledger_pages_taken", schemas.PROCESSED_LEDGER_PAGES, "load_no"
    )
    ledger_loads = _Table("ledger_loads", schemas.LEDGER_LOADS, "load_no")
    variance_report = _Table("variance_report", schemas.VARIANCE_REPORT, "payment_date")
    finance_summary = _Table("finance_summary", schemas.FINANCE_SUMMARY, "batch_date")
    quarantined_claims = _Table(
        "quarantine/claims", schemas.QUARANTINED_CLAIMS, "batch_date"
    )
    quarantined_responses = _Table(
        "quarantine/responses", schemas.QUARANTINED_RESPONSES, "reason"
    )
    quarantined_pages = _Table(
        "quarantine/ledger_pages", schemas.QUARANTINED_PAGES, "reason"
    )

    def __init__(self, spark: SparkSession, root: str, key: bytes | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bank_file_folder = self.path("ach")
        self._progress = Folder(spark, self.path("progress"))
        self._key = key
        self._admit(KeyHistory(Folder(spark, self.root)))

    def _admit(self, key_history: KeyHistory) -> None:
        key_history.require(self._key)

    @property
    def payment_fact(self) -> PartitionedTable:
        """The payment fact table, with unrounded amounts in the type recorded by `note_amount_type`."""
        return self.table(
            "payment_fact",
            self.with_amount_type(schemas.PAYMENT_FACT),
            "payment_batch_date",
        )

    def note_amount_type(self, adjudications: DataFrame) -> None:
        """Record the data type for all stored unrounded amounts, taken from the first claim feed loaded."""
        self.note(
            _AMOUNT_TYPE_MARKER,
            adjudications.schema[schemas.AMOUNT].dataType.simpleString(),
        )

    def with_amount_type(self, schema: StructType) -> StructType:
        """Return `schema` with its unrounded amount columns set to the recorded type, if there is one."""
        amount_type_ddl = self.noted(_AMOUNT_TYPE_MARKER)
        return (
            schemas.with_unrounded_type(schema, DataType.fromDDL(amount_type_ddl))
            if amount_type_ddl
            else schema
        )

    def path(self, name: str) -> str:
        """Return the path of `name` under the store root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, partition_column: str
    ) -> PartitionedTable:
        """Return a partitioned table that encrypts any member ids if the store has a key."""
        table_args = (self.spark, self.path(name), schema, partition_column)
        return (
            EncryptedTable(*table_args, self._key)
            if self._key and MEMBER in schema.names
            else PartitionedTable(*table_args)
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet, overwriting any previous version, and read it back."""
        if self._key and {MEMBER, ENCRYPTED_MEMBER}.intersection(df.columns):
            raise RemitflowError(
                f"{name} holds member ids, which an encrypted store keeps only in its tables"
            )
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame containing member ids, encrypting them at rest if the store has a key."""
        if not self._key:
            return materialize(df)
        encrypted_df = materialize(encrypt_columns(df, [MEMBER], self._key))
        return decrypt_columns(encrypted_df, [MEMBER], self._key).select(*df.columns)

    def has_payments(self) -> bool:
        """Return whether the payments table has been initialized from the payment history."""
        return self._progress.exists(_PAYMENTS_ADOPTED_MARKER)

    def adopt_payments(self, history: DataFrame) -> None:
        """Initialize the payments table from the payment history. Subsequent calls are no-ops."""
        if not self.has_payments():
            self.payments.insert_absent(history, ["claim_id"])
            self._progress.touch(_PAYMENTS_ADOPTED_MARKER)

    def live(self, inputs: Inputs) -> Inputs:
        """Return `inputs` with its payments replaced by the store's payments table, if initialized."""
        return (
            inputs.replacing(payments=self.payments.read())
            if self.has_payments()
            else inputs
        )

    def adopt_records(self, records: DataFrame) -> None:
        """Insert the payment records that are not already in the store."""
        self.payment_records.insert_absent(records, schemas.PAYMENT_RECORDS.names)

    def require_payments(self) -> None:
        """Raise if the payment history has not been loaded, since every claim would look unpaid."""
        if not self.has_payments():
            raise RemitflowError(
                f"{self.root} has no payments table yet; call adopt_payments first"
            )

    def dates_done(self, step: str) -> set[date]:
        """Return the batch dates for which `step` is marked complete."""
        return {date.fromisoformat(name) for name in self._progress.names(step)}

    def mark_done(self, step: str, batch_dates: Iterable[date]) -> None:
        """Mark `step` as complete for the given batch dates."""
        for batch_date in sorted(batch_dates):
            self._progress.touch(f"{step}/{batch_date}")

    def note(self, marker: str, value: object) -> None:
        """Persist a short metadata value under `marker`. An existing value is never overwritten."""
        if self.noted(marker) is None:
            self._progress.touch(f"{marker}/{quote(str(value), safe='')}")

    def noted(self, marker: str) -> str | None:
        """Return the value stored under `marker` as a string, or None if it is not set."""
        return next(map(unquote, self._progress.names(marker)), None)
