"""Tests for payouts and the daily pipeline: reruns, failure recovery, the cutoff and duplicate payment prevention."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from remitflow.errors import BatchHeldError, ControlMismatchError, RemitflowError
from remitflow.plans import payment_day
from remitflow.plans.disbursement import Disbursement, catch_up
from remitflow.plans.fact import load_fact
from remitflow.plans.payment_day import run_payment_day
from remitflow.plans.payout import PRICED, RECORDED, RELEASED
from remitflow.plans.reissue import Reissue
from remitflow.plans.runbook import run_checks
from remitflow.plans.store import Store
from remitflow.policy import EXAMPLE_ORIGINATOR
from remitflow.schemas import AMOUNT
from remitflow.sinks.tables import PartitionedTable
from tests.rows import (
    DAY,
    account,
    confirmation_file,
    dump_store,
    make_inputs,
    line,
    page,
    payment,
    record,
    rejection_file,
    run,
    inject_failure,
    table,
    values,
    version,
)

NEXT_DAY = date(2024, 1, 16)
MORNING = datetime(2024, 1, 15, 15)
VERSIONS = [
    version("C0"),
    version("C1", "10", provider="P2"),
    version("C2", "20"),
    version("C3", "30"),
    version("C4", None),
]
OUTCOME_COLUMNS = "provider_npi entry_seq batch_amount settled_count rejected_count variance_usd status".split()
OUTCOMES = [
    ("P1", 2, "50", 0, 1, "0", "MATCHED"),
    ("P2", 1, "10", 1, 0, "0", "MATCHED"),
    (None, None, "0", 0, 0, "7", "REVIEW"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    return make_inputs(
        spark,
        adjudications=VERSIONS,
        provider_accounts=[account(), account("P2", "222")],
        payments=[payment("C0", day="2024-01-12")],
        response_files=[
            rejection_file(1, [("C2", "REJ-77")], at="2024-01-16 08:00"),
            confirmation_file(2, [("C1", "2024-01-17"), ("C2", "2024-01-17")]),
            confirmation_file(3, [("C0", "2024-01-15")], day="2024-01-12"),
        ],
        gl_pages=[page(1, [line("C3", "30"), line(None, "7", provider=None)])],
    )


def run_day(store, inputs, clock=MORNING, day=DAY, run_id="scheduled__1"):
    return run_payment_day(
        Store(store.spark, store.root), inputs, day, run_id, clock, EXAMPLE_ORIGINATOR
    )


@pytest.fixture(scope="module")
def undisturbed(spark, inputs, tmp_path_factory):
    """Return a baseline store populated by one successful daily run."""
    store = Store(spark, tmp_path_factory.mktemp("undisturbed"))
    run_day(store, inputs)
    return store


def read_sent_totals_in_cents(store):
    files = Path(store.bank_file_folder).glob("*/[!.]*")
    return sorted(
        (path.parent.name, int(path.read_text().splitlines()[-1][27:39]))
        for path in files
    )


def test_payment_day_runs_end_to_end_and_is_idempotent(spark, store, inputs, caplog):
    with caplog.at_level("INFO", "remitflow"):
        assert values(run_day(store, inputs), *OUTCOME_COLUMNS) == OUTCOMES
    assert (
        "4 payable rows" in caplog.text
        and "1 rejections need manual review" in caplog.text
    )
    assert values(
        store.manual_reviews.read(), "claim_id", "rejection_code", AMOUNT
    ) == [("C2", "REJ-77", "20")]
    snapshot = dump_store(store)
    run_day(store, inputs)
    assert dump_store(store) == snapshot

    updated_inputs = inputs.replacing(
        adjudications=table(spark, "adjudications", [*VERSIONS, version("C5")])
    )
    assert (
        values(
            run_day(
                store, updated_inputs, datetime(2024, 1, 15, 23), run_id="manual__"
            ),
            *OUTCOME_COLUMNS,
        )
        == OUTCOMES
    )
    assert values(
        store.payments.read(),
        "claim_id",
        "ach_batch_id",
        "payment_status",
        "settlement_date",
    ) == [
        ("C0", "ACH_20240112_schedule", "SUBMITTED", None),
        ("C1", "ACH_20240115_schedule", "SETTLED", "2024-01-17"),
        ("C2", "ACH_20240115_schedule", "REJECTED", "2024-01-17"),
        ("C3", "ACH_20240115_schedule", "SUBMITTED", None),
    ]
    assert read_sent_totals_in_cents(store) == [("2024-01-15", 6000)]
    assert values(store.quarantined_claims.read(), "claim_id", "reason") == [
        ("C4", "MISSING_AMOUNT")
    ]
    assert values(
        store.finance_summary.read(),
        "subject",
        "review_count",
        "waiting_rows",
        "outcome",
    ) == [("Claims Payment Batch Complete — 2024-01-15 (3 claims)", 1, 4, "COMPLETE")]


FAILURE_POINTS = {
    "priced": (Store, "mark_done", lambda _, step, days: step == PRICED),
    "recorded": (Store, "mark_done", lambda _, step, days: step == RECORDED),
    "released": (Store, "mark_done", lambda _, step, days: step == RELEASED),
    "answered": (payment_day, "reconcile_date"),
    "lines stored": (PartitionedTable, "add_partitions"),
}


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_retry_after_failure_before_checkpoint_matches_clean_run(
    store, inputs, undisturbed, monkeypatch, stop
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(patch, *FAILURE_POINTS[stop])
        run_day(store, inputs)
    assert values(store.finance_summary.read(), "outcome", "failure") == [
        ("FAILED", "OSError('stopped')")
    ]

    assert values(run_day(store, inputs), *OUTCOME_COLUMNS) == OUTCOMES
    assert values(store.payments.read(), "claim_id") == ["C0", "C1", "C2", "C3"]
    assert read_sent_totals_in_cents(store) == [("2024-01-15", 6000)]
    assert dump_store(store) == dump_store(undisturbed)


def test_bank_file_is_held_when_cutoff_is_reached_mid_run(store, inputs):
    timestamps = iter([datetime(2024, 1, 15, 21, 59), datetime(2024, 1, 15, 22)])
    with pytest.raises(BatchHeldError):
        run_day(store, inputs, lambda: next(timestamps))
    assert read_sent_totals_in_cents(store) == []

    disbursement = Disbursement(store, [DAY])
    for hour in (14, 15):
        disbursement.send(datetime(2024, 1, 16, hour), EXAMPLE_ORIGINATOR)
        assert read_sent_totals_in_cents(store) == [("2024-01-15", 6000)]
        assert disbursement.was_held(DAY) and disbursement.sent_at(DAY) == datetime(
            2024, 1, 16, 14
        )


def test_runbook_checks_include_same_day_payments_and_are_read_only(
    spark, inputs, undisturbed
):
    late_versions = [
        version("C3", at="2024-01-15 15:00"),
        *2 * [version("C6", "-1", "2024-01-15 15:00")],
    ]
    rows_by_table = {
        "adjudications": 2 * VERSIONS[:4] + late_versions,
        "batch_runs": [run()],
    }
    snapshot = dump_store(undisturbed)
    updated_inputs = inputs.replacing(
        **{name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    )
    findings = run_checks(undisturbed, updated_inputs, DAY, NEXT_DAY)
    assert values(findings, *findings.columns) == [
        ("DUPLICATE", "2024-01-16", None, "C6", None, "-2"),
        ("LATE", "2024-01-15", "P1", "C6", None, "-1"),
        ("MISMATCH", "2024-01-15", None, None, "REVIEW", "7"),
        ("PREFLIGHT", "2024-01-16", "P1", None, "NEGATIVE_TOTAL", "-1"),
        ("REJECTED", "2024-01-15", "P1", "C2", "REJ-77", "20"),
    ]
    assert dump_store(undisturbed) == snapshot


def test_debt_is_netted_once_across_batches_and_reruns(spark, store, inputs):
    amounts = {
        "2024-01-15": "30",
        "2024-01-16": "-5",
        "2024-01-17": "100",
        "2024-01-18": "100",
    }
    versions = table(
        spark,
        "adjudications",
        [version(day, amount, f"{day} 09:00") for day, amount in amounts.items()],
    )
    history = table(
        spark,
        "payments",
        [payment("paid", "900", "2024-01-11"), payment("owed", "-50", "2024-01-12")],
    )
    inputs_with_debt = inputs.replacing(adjudications=versions, payments=history)
    for end_day in (15, 18, 18):
        catch_up(
            store,
            inputs_with_debt,
            DAY,
            date(2024, 1, end_day),
            MORNING,
            EXAMPLE_ORIGINATOR,
            net_debts=True,
        )
    assert values(
        store.provider_debts.read(), "batch_date", "debt_before", "debt_after"
    ) == [
        ("2024-01-15", "50", "20"),
        ("2024-01-16", "20", "25"),
        ("2024-01-17", "25", "0"),
        ("2024-01-18", "0", "0"),
    ]
    assert read_sent_totals_in_cents(store) == [
        ("2024-01-17", 7500),
        ("2024-01-18", 10000),
    ]
    assert (
        dict(values(store.payments.read(), "claim_id", AMOUNT)).items()
        >= amounts.items()
    )


def test_reissue_pays_once_and_does_not_modify_daily_batch(spark, store, monkeypatch):
    rejected_claims = {
        "again": "P1",
        "manual": "P1",
        "denied": "P1",
        "moved": "P2",
        "doubtful": "P2",
    }
    inputs = make_inputs(
        spark,
        payments=[
            payment(
                claim,
                day="2024-01-12",
                provider=npi,
                status="REJECTED",
                reason="REJ-77" * (claim == "manual"),
            )
            for claim, npi in rejected_claims.items()
        ],
        adjudications=[
            version("again", "2.665"),
            version("manual"),
            version("moved"),
            version("new", "7"),
        ]
        + [version("denied", decision="DENIED"), version("doubtful", provider="P2")],
        provider_accounts=[account(), account("P2", "1"), account("P2", "2")],
    )
    run_day(store, inputs)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(
            patch, Store, "mark_done", lambda _, step, days: step.endswith(RECORDED)
        )
        Reissue(store, DAY).run(inputs, "manual__", MORNING, EXAMPLE_ORIGINATOR)
    for day in (NEXT_DAY, DAY, DAY):
        Reissue(store, day).run(inputs, "manual__", MORNING, EXAMPLE_ORIGINATOR)

    assert values(
        Reissue(store, DAY).outcomes(EXAMPLE_ORIGINATOR),
        "claim_id",
        "outcome",
        "entry_cents",
    ) == [
        ("again", "REISSUED", 266),
        ("denied", "NOT_PAYABLE", None),
        ("doubtful", "BAD_ACCOUNT", None),
        ("manual", "MANUAL_REVIEW", None),
        ("moved", "NOT_PAYABLE", None),
    ]
    assert read_sent_totals_in_cents(store) == [
        ("2024-01-15", 266),
        ("2024-01-15", 700),
    ]
    assert values(store.payment_records.read(), "claim_id", "ach_batch_id") == [
        ("again", "ACH_20240115_manual__")
    ]
    assert values(store.payments.read([DAY]), "claim_id") == ["new"]


def test_high_precision_amount_is_rounded_once_and_stored_unrounded_in_fact(
    spark, store, inputs
):
    amount = lit("1.005010").cast("decimal(18,6)")
    versions = table(spark, "adjudications", [version("C1")]).withColumn(AMOUNT, amount)
    precise_inputs = inputs.replacing(
        adjudications=versions,
        payment_records=table(spark, "payment_records", [record("C1")]),
    )
    assert values(
        catch_up(store, precise_inputs, DAY, DAY, MORNING, EXAMPLE_ORIGINATOR), AMOUNT
    ) == ["1.01"]
    load_fact(store, precise_inputs, datetime(2024, 2, 1))
    assert values(store.payment_fact.read(), AMOUNT) == ["1.00501"]


def test_held_claims_are_excluded_from_next_day_batch(spark, store, inputs):
    with pytest.raises(BatchHeldError):
        run_day(store, inputs, datetime(2024, 1, 15, 22))
    assert read_sent_totals_in_cents(store) == []
    assert values(
        store.finance_summary.read(), "outcome", "ach_batch_id", "claim_count"
    ) == [("HELD", "N/A", 0)]

    updated_inputs = inputs.replacing(
        adjudications=table(spark, "adjudications", [*VERSIONS, version("C5", "5")])
    )
    for day in (NEXT_DAY, DAY):
        Disbursement(store, [day]).run(
            updated_inputs, "manual__", MORNING, EXAMPLE_ORIGINATOR
        )
    assert read_sent_totals_in_cents(store) == [
        ("2024-01-15", 6000),
        ("2024-01-16", 500),
    ]


def test_bank_file_with_duplicate_payment_is_not_released(spark, store, inputs):
    store.adopt_payments(inputs.payments)
    disbursement = Disbursement(store, [DAY])
    disbursement.price(inputs.adjudications, inputs.provider_accounts, "manual__")
    store.payments.insert_absent(
        table(spark, "payments", [payment("C3", "30", NEXT_DAY)]), ["claim_id"]
    )
    disbursement.record(MORNING)
    with pytest.raises(ControlMismatchError):
        disbursement.release(MORNING, EXAMPLE_ORIGINATOR)
    assert read_sent_totals_in_cents(store) == [] and disbursement.outstanding(
        RELEASED
    ) == [DAY]


def test_disbursement_requires_payment_history(store, inputs):
    with pytest.raises(RemitflowError, match="adopt_payments"):
        Disbursement(store, [DAY]).run(inputs, "manual__", MORNING, EXAMPLE_ORIGINATOR)


def test_catch_up_writes_one_file_per_day_with_claims_and_is_idempotent(
    spark, store, inputs
):
    versions = [
        version("C1", "1", "2024-01-13 09:00"),
        version("C2", "2", "2024-01-17 09:00"),
    ]
    backlog = inputs.replacing(adjudications=table(spark, "adjudications", versions))
    for _ in range(2):
        payments = catch_up(
            store,
            backlog,
            date(2024, 1, 13),
            date(2024, 1, 17),
            MORNING,
            EXAMPLE_ORIGINATOR,
        )
        assert values(payments, "claim_id", "payment_status") == [
            ("C1", "SUBMITTED"),
            ("C2", "SUBMITTED"),
        ]
        assert read_sent_totals_in_cents(store) == [
            ("2024-01-15", 100),
            ("2024-01-17", 200),
        ]
