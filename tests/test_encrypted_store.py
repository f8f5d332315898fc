"""Tests for member ID encryption at rest and key rotation. All keys and IDs are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from remitflow.errors import RemitflowError, EncryptionKeyError
from remitflow.operators.privacy import (
    ENCRYPTED_MEMBER,
    MEMBER,
    encrypt_columns,
    opens_with,
)
from remitflow.plans import key_rotation
from remitflow.plans.fact import load_fact
from remitflow.plans.key_rotation import KeyRotation
from remitflow.plans.payment_day import run_payment_day
from remitflow.plans.store import Store
from remitflow.policy import EXAMPLE_ORIGINATOR
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources.tables import Inputs
from remitflow.streaming import claims
from remitflow.streaming.runner import open_stream
from tests.rows import (
    DAY,
    account,
    dump_store,
    payment,
    record,
    rejection_file,
    inject_failure,
    table,
    values,
    version,
    write_tables,
)

OLD = bytes(32)
NEW = bytes(range(32))
OTHER = b"x" * 32
MORNING = datetime(2024, 1, 15, 15)
SAMPLE_PAYMENTS = [
    payment(f"P{i}", member=member_id)
    for i, member_id in enumerate(["secret", "secret", " Sécret", "", None])
]


def collect_store_contents(store):
    tables = [
        store.payments,
        store.payment_fact,
        store.priced_batches,
        store.quarantined_claims,
    ]
    dfs = [store_table.read() for store_table in tables] + [
        claims.read_accepted_adjudications(store)
    ]
    return [values(df, *df.columns) for df in dfs]


def run_jobs(store, data_dir):
    inputs = Inputs.from_folder(store.spark, data_dir)
    run_payment_day(store, inputs, DAY, "manual__", MORNING, EXAMPLE_ORIGINATOR)
    for lookback_days in (0, 5):
        load_fact(store, inputs, datetime(2024, 2, 1), lookback_days)
    claims.start_intake(
        store, open_stream(store.spark, data_dir, "adjudications")
    ).awaitTermination()


def test_plaintext_ids_are_never_written_and_interrupted_rotation_loses_no_data(
    spark, store, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        payments=SAMPLE_PAYMENTS,
        adjudications=[version("C1", member=f"secret {suffix}") for suffix in "ba"]
        + [version("C2", None, member="secret")],
        provider_accounts=[account()],
        payment_records=[record("C1")],
        response_files=[rejection_file(1, [("C1", "REJ-77")])],
    )
    run_jobs(store, data_dir)

    encrypted_store = Store(spark, tmp_path / "sealed", OLD)
    dataframe_cls = type(spark.range(0))
    written_columns = set()
    with monkeypatch.context() as patch:
        original_checkpoint = dataframe_cls.checkpoint
        original_write = dataframe_cls.write.fget
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: written_columns.update(df.columns) or original_checkpoint(df),
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(
                lambda df: written_columns.update(df.columns) or original_write(df)
            ),
        )
        run_jobs(encrypted_store, data_dir)
        assert collect_store_contents(encrypted_store) == collect_store_contents(store)

        with monkeypatch.context() as failure_patch, pytest.raises(OSError):
            inject_failure(
                failure_patch,
                PartitionedTable,
                "_publish",
                lambda store_table, df: store_table.path.endswith("payment_fact"),
            )
            KeyRotation(spark, encrypted_store.root, OLD, NEW).run()
        for key in (OLD, NEW):
            with pytest.raises(EncryptionKeyError):
                Store(spark, encrypted_store.root, key)
        KeyRotation(spark, encrypted_store.root, OLD, NEW).run()
    assert ENCRYPTED_MEMBER in written_columns and MEMBER not in written_columns

    rotated_store = Store(spark, encrypted_store.root, NEW)
    snapshot = dump_store(rotated_store)
    assert collect_store_contents(rotated_store) == collect_store_contents(
        store
    ) and "secret" not in str(snapshot)
    parquet_paths = [
        str(path) for path in Path(encrypted_store.root).rglob("*.parquet")
    ]
    encrypted_ids_df = (
        spark.read.schema(f"{ENCRYPTED_MEMBER} binary").parquet(*parquet_paths).dropna()
    )
    assert (
        encrypted_ids_df.count() > 0
        and encrypted_ids_df.where(
            opens_with(encrypted_ids_df, ENCRYPTED_MEMBER, OLD)
        ).isEmpty()
    )
    KeyRotation(spark, encrypted_store.root, OLD, NEW).run()
    assert dump_store(rotated_store) == snapshot


def test_store_rejects_missing_or_incorrect_key(spark, store, tmp_path):
    encrypted_store = Store(spark, tmp_path / "sealed", OLD)
    store.mark_done("priced", [DAY])
    for root, key in [
        (encrypted_store.root, None),
        (encrypted_store.root, NEW),
        (store.root, OLD),
        (tmp_path / "new", OLD[:16]),
    ]:
        with pytest.raises(EncryptionKeyError):
            Store(spark, root, key)
    for keys in [(OLD, OLD), (OLD, NEW[:16]), (OTHER, NEW)]:
        with pytest.raises(EncryptionKeyError):
            KeyRotation(spark, encrypted_store.root, *keys)
    with pytest.raises(RemitflowError, match="holds member ids"):
        encrypted_store.save("report", table(spark, "payments", SAMPLE_PAYMENTS))


def test_rotation_aborts_without_changes_when_neither_key_decrypts_an_id(
    spark, tmp_path
):
    encrypted_store = Store(spark, tmp_path, OLD)
    encrypted_store.adopt_payments(table(spark, "payments", SAMPLE_PAYMENTS))
    corrupt_df = (
        table(spark, "payments", [payment("C9")])
        .withColumn(ENCRYPTED_MEMBER, lit(OTHER))
        .drop(MEMBER)
    )
    encrypted_store.payments.append(corrupt_df)
    snapshot = dump_store(encrypted_store)
    with pytest.raises(EncryptionKeyError, match="neither key"):
        KeyRotation(spark, encrypted_store.root, OLD, NEW).run()
    assert dump_store(Store(spark, tmp_path, OLD)) == snapshot


def test_rotation_validates_single_key_table_without_trying_wrong_key_on_every_id(
    spark, tmp_path, monkeypatch
):
    def check_key_or_raise(df, column, key):
        return (
            when(opens_with(df, column, key), True)
            .when(col("claim_id") == "P0", False)
            .otherwise(wrong_key_error)
        )

    wrong_key_error = raise_error("the wrong key was tried").cast("boolean")
    Store(spark, tmp_path, OLD).adopt_payments(
        table(spark, "payments", SAMPLE_PAYMENTS).coalesce(1)
    )
    monkeypatch.setattr(key_rotation, "opens_with", check_key_or_raise)
    for _ in range(2):
        KeyRotation(spark, tmp_path, OLD, NEW).run()
    assert values(Store(spark, tmp_path, NEW).payments.read(), "claim_id", MEMBER) == [
        row[:2] for row in SAMPLE_PAYMENTS
    ]


def test_rotation_handles_partition_with_mixed_encryption_keys(spark, tmp_path):
    encrypted_store = Store(spark, tmp_path, OLD)
    encrypted_store.adopt_payments(table(spark, "payments", SAMPLE_PAYMENTS[:1]))
    encrypted_store.payments.append(
        encrypt_columns(table(spark, "payments", SAMPLE_PAYMENTS[1:]), [MEMBER], NEW)
    )
    KeyRotation(spark, tmp_path, OLD, NEW).run()
    assert values(Store(spark, tmp_path, NEW).payments.read(), "claim_id", MEMBER) == [
        row[:2] for row in SAMPLE_PAYMENTS
    ]
