"""Tests for full builds and incremental loads of the payment fact table."""

from datetime import datetime
from pathlib import Path

import pytest

from remitflow.errors import DuplicateKeyError
from remitflow.operators.fact import build_current_fact
from remitflow.plans.fact import build_fact, load_fact, upsert_fact
from remitflow.sinks.tables import PartitionedTable
from tests.rows import make_inputs, mark, record, values, version

FIRST_LOAD = datetime(2024, 1, 17)
SECOND_LOAD = datetime(2024, 1, 20)


@pytest.fixture
def inputs(spark):
    return make_inputs(
        spark,
        adjudications=[
            *map(version, ["C1", "C2", "C3", "C4"]),
            version("C1", "1.2345", "2024-01-15 11:00"),
        ],
        payment_records=[
            record("C1"),
            record("C2", "2024-01-16"),
            record("C2", "2024-01-16", at="2024-01-18 09:00", status="SETTLED"),
            record("C3", at="2024-01-18 09:00"),
            record("C4", "2024-01-17"),
        ],
        gl_claim_status=[mark("C1")],
    )


def collect_fact_statuses(store):
    return values(store.payment_fact.read(), "claim_id", "payment_status")


def test_full_build_keeps_all_versions_and_upsert_rejects_duplicate_keys(store, inputs):
    for _ in range(2):
        build_fact(store, inputs, FIRST_LOAD)
    first_claim = store.payment_fact.read().where("claim_id = 'C1'")
    assert values(
        first_claim, "final_payment_amount_usd", "gl_reconciliation_status"
    ) == [
        ("1.2345", "MATCHED"),
        ("100", "MATCHED"),
    ]
    with pytest.raises(DuplicateKeyError):
        upsert_fact(store, first_claim)


def test_incremental_load_adds_only_newer_batches_and_is_idempotent(store, inputs):
    for load_time in (FIRST_LOAD, SECOND_LOAD, datetime(2024, 2, 1)):
        load_fact(store, inputs, load_time)
    assert collect_fact_statuses(store) == [
        ("C1", "SUBMITTED"),
        ("C2", "SUBMITTED"),
        ("C4", "SUBMITTED"),
    ]
    assert values(store.payment_fact.read(), "_loaded_at") == [
        str(FIRST_LOAD),
        str(FIRST_LOAD),
        str(SECOND_LOAD),
    ]


def test_lookback_load_recovers_after_publishing_only_latest_partition(
    store, inputs, monkeypatch
):
    original_publish = PartitionedTable._publish

    def publish_latest_partition_and_fail(self, df):
        original_publish(self, df.where("payment_batch_date = '2024-01-17'"))
        raise OSError("stopped")

    load_fact(store, inputs, FIRST_LOAD, lookback_days=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "_publish", publish_latest_partition_and_fail)
        load_fact(store, inputs, SECOND_LOAD, lookback_days=1)
    load_fact(store, inputs, SECOND_LOAD, lookback_days=1)

    expected = [("C1", "SUBMITTED"), ("C2", "SETTLED"), ("C4", "SUBMITTED")]
    assert collect_fact_statuses(store) == expected
    assert (
        values(
            store.spark.read.parquet(store.payment_fact.path),
            "claim_id",
            "payment_status",
        )
        == expected
    )


def test_staged_and_published_bytes_per_row_are_below_id_length(
    spark, store, monkeypatch
):
    original_publish = PartitionedTable._publish
    sizes = []
    claims = [f"C{n}" for n in range(20_000)]

    def publish_and_measure(self, df):
        original_publish(self, df)
        for pattern in ("_staged/*", "payment_batch_date=*"):
            sizes.append(
                sum(
                    path.stat().st_size
                    for path in Path(self.path).glob(f"{pattern}/*.parquet")
                )
            )

    sources = make_inputs(
        spark,
        adjudications=[*map(version, claims)],
        payment_records=[*map(record, claims)],
    )
    monkeypatch.setattr(PartitionedTable, "_publish", publish_and_measure)
    upsert_fact(
        store,
        build_current_fact(
            sources.adjudications,
            sources.payment_records,
            sources.gl_claim_status,
            FIRST_LOAD,
        ),
    )
    assert len(sizes) == 2 and all(16 < size / len(claims) < 32 for size in sizes)
