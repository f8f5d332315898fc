"""Tests for ledger loads, response file processing, correcting journals and batch replay."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import substring

from remitflow.analytics.replay import replay_batches
from remitflow.operators.validation import check_fetch_completeness
from remitflow.plans.reconciliation import (
    draft_journal,
    reconcile_incrementally,
    reconcile_period,
)
from remitflow.plans.responses import sweep_responses
from remitflow.plans.store import Store
from remitflow.schemas import AMOUNT, LEDGER_LOADS, PAYMENT_CHANGES
from remitflow.sinks.tables import PartitionedTable
from remitflow.sources.ledger import read_entries, read_page_folder
from tests.rows import (
    DAY,
    account,
    confirmation_file,
    dump_store,
    make_inputs,
    line,
    page,
    payment,
    rejection_file,
    run,
    inject_failure,
    table,
    values,
    version,
)

FIRST = datetime(2024, 2, 1)
SECOND = datetime(2024, 3, 1)
# The malformed page bodies are synthetic test data.
PAGES = [
    page(1, [line("C1", "60"), line("C9", day="never")], "2023-06-01"),
    page(2, "{", "2023-06-01"),
]


def add_partitions_failure_point(table_name):
    return (
        PartitionedTable,
        "add_partitions",
        lambda target_table, df: target_table.path.endswith(table_name),
    )


@pytest.mark.parametrize("days", [1, 31, 32])
def test_malformed_pages_are_quarantined_regardless_of_period_length(
    spark, store, days
):
    inputs = make_inputs(spark, gl_pages=PAGES)
    reconcile_period(
        store, inputs.payments, inputs.gl_pages, FIRST, (DAY - timedelta(days - 1), DAY)
    )
    assert values(store.quarantined_pages.read(), "page_id", "reason") == [
        (2, "MALFORMED_JSON")
    ]
    assert values(store.variance_report.read(), "gl_amount") == ["60"]


@pytest.mark.parametrize("stopped_before", ["ledger_pages_taken", "ledger_loads"])
def test_incremental_load_skips_processed_pages_and_does_not_duplicate_lines(
    spark, store, monkeypatch, stopped_before
):
    payments = table(
        spark, "payments", [payment("C1"), payment("C2", day="2024-01-16")]
    )
    reconcile_incrementally(store, payments, table(spark, "gl_pages", PAGES), FIRST)

    # Change the bodies of the processed pages so that reparsing would show up in the ledger lines or the quarantine.
    pages = table(
        spark,
        "gl_pages",
        [page(1, "{"), page(2, [line("C2")]), *2 * [page(3, [line("C1", "40")])]],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(patch, *add_partitions_failure_point(stopped_before))
        reconcile_incrementally(store, payments, pages, SECOND)
    reconcile_incrementally(store, payments, pages, SECOND)
    assert values(store.ledger_loads.read(), *LEDGER_LOADS.names[:-1]) == [
        (str(FIRST), "2024-01-15", 1, 1, "60", "40", 1, 1),
        (str(FIRST), None, 1, 1, "0", "0", 0, 1),
        (str(SECOND), "2024-01-15", 1, 2, "100", "0", 0, 0),
    ]
    assert values(store.quarantined_pages.read(), "page_id") == [2]
    assert values(store.variance_report.read(), "payment_date", "status") == [
        ("2024-01-15", "MATCHED")
    ]

    snapshot = dump_store(store)
    reconcile_incrementally(store, payments, pages, datetime(2024, 4, 1))
    assert dump_store(store) == snapshot


@pytest.mark.parametrize(
    "stop",
    [
        add_partitions_failure_point("response_files_taken"),
        add_partitions_failure_point("payment_changes"),
        (Store, "note"),
    ],
    ids=["logged", "taken", "applied"],
)
def test_sweep_responses_logs_changes_once_and_preserves_earlier_rejection(
    spark, store, monkeypatch, stop
):
    store.adopt_payments(
        table(spark, "payments", [payment("C1"), payment("C2", status="SETTLED")])
    )
    initial_files = [
        rejection_file(1, [("C1", "REJ-77"), ("ghost", "REJ-82")]),
        confirmation_file(2, [("C2", None)]),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_failure(patch, *stop)
        sweep_responses(store, table(spark, "response_files", initial_files), FIRST)
    sweep_responses(store, table(spark, "response_files", initial_files), FIRST)
    new_files = [confirmation_file(3, [("C1", "2024-01-17")]), confirmation_file(4, "")]
    sweep_responses(
        store, table(spark, "response_files", initial_files + new_files), SECOND
    )

    assert values(store.payment_changes.read(), *PAYMENT_CHANGES.names[:-1]) == [
        (str(FIRST), "2024-01-15", "C1", "SUBMITTED", "REJECTED", None, "REJ-77", 1),
        (str(FIRST), "2024-01-15", "ghost", None, None, None, None, 1),
        (
            str(SECOND),
            "2024-01-15",
            "C1",
            "REJECTED",
            "REJECTED",
            "2024-01-17",
            "REJ-77",
            0,
        ),
    ]
    states = values(store.payments.read(), "payment_status", "settlement_date")
    assert states == [("REJECTED", "2024-01-17"), ("SETTLED", None)]
    assert values(store.manual_reviews.read(), "claim_id", AMOUNT) == [
        ("C1", "100"),
        ("ghost", None),
    ]
    assert values(store.quarantined_responses.read(), "file_id", "reason") == [
        (4, "EMPTY_BODY")
    ]


def test_journal_round_trips_as_ledger_pages_and_needs_no_further_corrections(
    spark, store
):
    claims = [f"missing{n}" for n in range(500)] + ["twice", "astray", "close"]
    payment_rows = [
        *map(payment, claims),
        payment("anonymous", "8"),
        payment("returned", status="REJECTED"),
    ]
    lines = [
        line("twice"),
        line("twice", "100.000001"),
        line("astray", provider=None),
        line("close", "99"),
    ]
    lines += [line(None, "8"), line("returned", credit="30"), line("ghost")]
    payments = table(spark, "payments", payment_rows)
    posted_entries = read_entries(table(spark, "gl_pages", [page(1, lines)]))
    journal = draft_journal(store, payments, posted_entries, date(2024, 1, 31))
    columns = ("provider_npi", "entered_debit", "entered_credit")
    assert values(
        journal.where("claim_id NOT LIKE 'missing%'"), "claim_id", *columns, "page_no"
    ) == [
        ("astray", "P1", "100", "0", 1),
        ("astray", None, "0", "100", 1),
        ("returned", "P1", "0", "70", 2),
        ("twice", "P1", "0", "100.000001", 2),
    ]

    pages = read_page_folder(spark, store.path("journals"))
    assert values(
        check_fetch_completeness(pages), "request_date", "page_count", "is_complete"
    ) == [("2024-01-31", 2, True)]
    draft_entries = read_entries(pages)
    assert values(draft_entries, substring("description", 15, 99), *columns) == values(
        journal, "claim_id", *columns
    )
    assert draft_journal(
        store, payments, posted_entries.union(draft_entries), date(2024, 1, 31)
    ).isEmpty()
    assert read_page_folder(spark, store.path("journals")).isEmpty()


def test_replay_pays_claim_in_first_run_where_latest_version_is_payable(spark):
    inputs = make_inputs(
        spark,
        provider_accounts=[account()],
        batch_runs=[
            run(),
            run("2024-01-16"),
            run("2024-01-17", started="2024-01-14 12:00"),
        ],
        adjudications=[
            version("on the dot", "1", "2024-01-15 14:00"),
            version("just after", "2", "2024-01-15 14:00:00.000001"),
            *(
                version("mended", amount, ts)
                for amount, ts in [
                    (None, "2024-01-15 09:00"),
                    ("3", "2024-01-16 09:00"),
                ]
            ),
            *(
                version("spoiled", amount, ts)
                for amount, ts in [
                    ("4", "2024-01-14 09:00"),
                    (None, "2024-01-15 09:00"),
                ]
            ),
            version("too late", "5", "2024-01-16 15:00"),
        ],
    )
    replayed = replay_batches(
        inputs.adjudications, inputs.provider_accounts, inputs.batch_runs
    )
    assert values(replayed, AMOUNT, "batch_date") == [
        ("1", "2024-01-15"),
        ("2", "2024-01-16"),
        ("3", "2024-01-16"),
        ("4", "2024-01-17"),
    ]
