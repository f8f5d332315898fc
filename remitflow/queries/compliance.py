"""Compliance queries for deadlines, retention, encryption and audit sampling."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from remitflow.analytics import sampling
from remitflow.operators import deadlines, privacy
from remitflow.operators.keyed import union_by_name
from remitflow.operators.payments import keyed_by_attempt
from remitflow.plans.fact import load_fact
from remitflow.plans.key_rotation import KeyRotation
from remitflow.plans.payment_day import run_payment_day
from remitflow.plans.store import Store
from remitflow.policy import EXAMPLE_ORIGINATOR
from remitflow.queries.common import (
    BATCH_DATE,
    BOOKS_CLOSED_AT,
    RUN_ID,
    RUN_TIME,
    InputSource,
    create_scratch_store,
    resolve_inputs,
)
from remitflow.sinks.encrypted import EncryptedTable

# Public dummy keys for demonstrating encryption. They provide no security.
DEMO_KEY = bytes(range(privacy.KEY_BYTES))
NEXT_DEMO_KEY = bytes(range(privacy.KEY_BYTES, 2 * privacy.KEY_BYTES))


def submission_cutoff(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Flag batches submitted at or after the bank's cutoff, with their processing date and delayed amount."""
    inputs = resolve_inputs(spark, data_dir)
    return deadlines.build_cutoff_report(inputs.batch_runs, inputs.payments)


def sla_breaches(
    spark: SparkSession,
    data_dir: InputSource,
    as_of: datetime = datetime(2024, 4, 1, 12),
) -> DataFrame:
    """List the settlement and reconciliation SLA breaches as of the given time."""
    inputs = resolve_inputs(spark, data_dir)
    return deadlines.find_sla_breaches(inputs.payments, inputs.batch_runs, as_of)


def retention_status(
    spark: SparkSession, data_dir: InputSource, as_of: date = date(2031, 2, 28)
) -> DataFrame:
    """Compute each payment's retention end date and flag expired records without deleting them."""
    return deadlines.compute_retention_status(
        resolve_inputs(spark, data_dir).payments, as_of
    )


def protect_member_ids(
    spark: SparkSession, data_dir: InputSource, key: bytes = DEMO_KEY
) -> DataFrame:
    """Write the payments with encrypted member IDs, then read them back and decrypt the IDs."""
    encrypted = privacy.encrypt_columns(
        resolve_inputs(spark, data_dir).payments, ["member_id"], key
    )
    stored = create_scratch_store(spark, "protected").save(
        "protected_payments", encrypted
    )
    decrypted = privacy.decrypt_columns(stored, ["member_id"], key)
    return decrypted.select(
        "claim_id", "member_id_encrypted", col("member_id").alias("member_id_restored")
    )


def encrypted_payment_store(
    spark: SparkSession, data_dir: InputSource, key: bytes = DEMO_KEY
) -> DataFrame:
    """Run a daily payment cycle and fact load with member IDs encrypted at rest, then decrypt each table's IDs."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "encrypted", key)
    run_payment_day(store, inputs, BATCH_DATE, RUN_ID, RUN_TIME, EXAMPLE_ORIGINATOR)
    load_fact(store, inputs, BOOKS_CLOSED_AT)
    batch_tables = {
        "PRICED_BATCH": store.priced_batches,
        "QUARANTINE": store.quarantined_claims,
    }
    return _select_stored_member_ids(
        PAYMENTS=store.payments, PAYMENT_FACT=store.payment_fact, **batch_tables
    )


def member_key_rotation(
    spark: SparkSession,
    data_dir: InputSource,
    old_key: bytes = DEMO_KEY,
    new_key: bytes = NEXT_DEMO_KEY,
) -> DataFrame:
    """Simulate a key rotation interrupted after one table, rerun it, then decrypt the IDs with the new key."""
    inputs = resolve_inputs(spark, data_dir)
    store = create_scratch_store(spark, "rotation", old_key)
    store.adopt_payments(inputs.payments)
    load_fact(store, inputs, BOOKS_CLOSED_AT)
    interrupted_rotation = KeyRotation(spark, store.root, old_key, new_key)
    if pending_rewrites := interrupted_rotation.begin():
        interrupted_rotation.rewrite(*pending_rewrites[0])

    KeyRotation(spark, store.root, old_key, new_key).run()
    rotated_store = Store(spark, store.root, new_key)
    return _select_stored_member_ids(
        PAYMENTS=rotated_store.payments, PAYMENT_FACT=rotated_store.payment_fact
    )


def _select_stored_member_ids(**tables: EncryptedTable) -> DataFrame:
    dfs = (
        table.read_with_ciphertext().withColumn("stored_table", lit(name))
        for name, table in tables.items()
    )
    id_columns = "member_id_encrypted", col("member_id").alias("member_id_restored")
    combined = union_by_name(*map(keyed_by_attempt, dfs))
    return combined.select(
        "stored_table", "claim_id", "payment_batch_date", "payment_status", *id_columns
    )


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: InputSource,
    start: Decimal = Decimal("12345.67"),
    interval: Decimal = Decimal("25000"),
) -> DataFrame:
    """Draw a systematic monetary unit sample, in which every dollar paid is equally likely to be selected."""
    return sampling.monetary_unit_sample(
        resolve_inputs(spark, data_dir).payments, start, interval
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: InputSource, seed: int = 0
) -> DataFrame:
    """Draw a reproducible 2% stratified random sample that covers every batch and status."""
    return sampling.stratified_sample(resolve_inputs(spark, data_dir).payments, seed)
