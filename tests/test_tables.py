"""Tests for table writes, including recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pytest

from remitflow.sinks.tables import PartitionedTable
from tests.rows import DAY, payment, table, values

NEXT_DAY = date(2024, 1, 16)


@pytest.fixture
def payments(spark, store):
    store.payments.overwrite(
        table(
            spark,
            "payments",
            [payment("C1"), payment("C2"), payment("C3", day=NEXT_DAY)],
        )
    )
    return store.payments


def amounts(df):
    return values(df, "claim_id", "final_payment_amount_usd")


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert (
        store.payments.read().schema.simpleString()
        == store.payments.schema.simpleString()
    )
    assert store.payments.read().isEmpty() and store.payments.read([DAY]).isEmpty()


def test_insert_absent_skips_existing_keys(spark, payments):
    payments.insert_absent(
        table(spark, "payments", [payment("C1", "7", NEXT_DAY), payment("c1", "8")]),
        ["claim_id"],
    )
    assert amounts(payments.read()) == [
        ("C1", "100"),
        ("C2", "100"),
        ("C3", "100"),
        ("c1", "8"),
    ]


def test_insert_retry_ignores_uncommitted_files_from_failed_attempt(spark, payments):
    new_df = table(spark, "payments", [payment("C4")])
    task_output_path = (
        f"{payments.path}/_temporary/0/task_202401151400000000_0001_m_000000"
    )
    new_df.write.partitionBy("payment_batch_date").parquet(task_output_path)
    payments.insert_absent(new_df, ["claim_id"])
    assert values(payments.read(), "claim_id") == ["C1", "C2", "C3", "C4"]


def test_upsert_rewrites_only_affected_partitions(spark, payments):
    unaffected_files = set(
        Path(payments.path, f"payment_batch_date={NEXT_DAY}").iterdir()
    )
    payments.upsert(
        table(spark, "payments", [payment("C1", "7"), payment("C4", "8")]), ["claim_id"]
    )
    assert amounts(payments.read()) == [
        ("C1", "7"),
        ("C2", "100"),
        ("C3", "100"),
        ("C4", "8"),
    ]
    assert (
        set(Path(payments.path, f"payment_batch_date={NEXT_DAY}").iterdir())
        == unaffected_files
    )
    assert not any(Path(payments.path, "_staged").iterdir())


def test_replace_preserves_partitions_without_new_rows_unless_listed(spark, payments):
    replacement_df = table(spark, "payments", [payment("C9")])
    payments.replace(replacement_df)
    assert values(payments.read(), "claim_id") == ["C3", "C9"]
    payments.replace(replacement_df, [DAY, NEXT_DAY])
    assert values(payments.read(), "claim_id") == ["C9"]


def test_failed_computation_leaves_table_unchanged(spark, payments):
    failing_df = (
        table(spark, "payments", [payment("C9")])
        .repartition(2)
        .where("raise_error(claim_id) is null")
    )
    with pytest.raises(Exception, match="C9"):
        payments.replace(failing_df)
    assert values(payments.read(), "claim_id") == ["C1", "C2", "C3"]


def test_interrupted_partition_overwrite_recovers_without_data_loss(
    spark, payments, monkeypatch
):
    def truncate_partition_and_fail(self, df):
        empty_df = df.limit(0).drop("payment_batch_date")
        empty_df.write.parquet(
            f"{self.path}/payment_batch_date={DAY}", mode="overwrite"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_publish", truncate_partition_and_fail)
        payments.upsert(table(spark, "payments", [payment("C1", "7")]), ["claim_id"])
    assert amounts(payments.read()) == [("C1", "7"), ("C2", "100"), ("C3", "100")]
    assert amounts(payments.read([NEXT_DAY])) == [("C3", "100")]

    payments.merge(
        table(spark, "payments", [payment("C4", "8")]),
        lambda target, source: target.unionByName(source),
    )
    expected = [("C1", "7"), ("C2", "100"), ("C3", "100"), ("C4", "8")]
    assert (
        amounts(payments.read())
        == amounts(spark.read.parquet(payments.path))
        == expected
    )
