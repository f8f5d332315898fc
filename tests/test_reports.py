"""Tests for report and audit queries, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from remitflow.queries import (
    audits,
    compliance,
    finance,
    providers,
    reconciliation,
    variances,
)
from tests.rows import (
    account,
    line,
    mark,
    page,
    payment,
    run,
    values,
    version,
    write_tables,
)


def january_date(day):
    return f"2024-01-{day:02}"


@pytest.fixture
def folder(tmp_path):
    def write_inputs(gl_lines=(), **tables):
        return write_tables(
            tmp_path, **{"gl_pages": [page(1, list(gl_lines))], **tables}
        )

    return write_inputs


def test_fifo_clearing_matches_oldest_amounts_first(spark, folder):
    payments = [
        payment("C1", "100", january_date(2)),
        payment("C2", "50", january_date(3)),
        payment("C3", "9", january_date(4)),
    ]
    data_dir = folder(
        [line(None, "30", january_date(1)), line(None, "120", january_date(5))],
        payments=payments,
    )
    assert values(
        variances.gl_fifo_clearing(spark, data_dir), "payment_date", "gl_date", "amount"
    ) == [
        (january_date(2), january_date(1), "30"),
        (january_date(2), january_date(5), "70"),
        (january_date(3), january_date(5), "50"),
        (january_date(4), None, "9"),
    ]


def test_negative_balance_carries_forward_until_offset(spark, folder):
    net_amounts = ["40", "-100", "30", "90"]
    data_dir = folder(
        payments=[
            payment(net, net, january_date(day))
            for day, net in enumerate(net_amounts, start=2)
        ]
    )
    rows = values(
        finance.negative_balance_carry_forward(spark, data_dir),
        "payment_batch_date",
        "payout",
        "debt_after",
    )
    assert [amounts for _, *amounts in rows] == [
        ["40", "0"],
        ["0", "100"],
        ["0", "70"],
        ["20", "0"],
    ]


def test_late_posting_is_reported_as_offset_streak_and_open_balance(spark, folder):
    payments = [
        payment("C1", "100", january_date(2)),
        payment("C2", "7", january_date(12)),
    ]
    data_dir = folder(
        [line("C1", "99", january_date(9)), line("C2", "7", january_date(20))],
        payments=payments,
    )
    offsets_df = variances.variance_timing_offsets(spark, data_dir)
    assert values(offsets_df, "payment_date", "offset_date", "net_gap") == [
        (january_date(2), january_date(9), "-1")
    ]
    streaks_df = variances.variance_streaks(spark, data_dir)
    assert values(streaks_df, "date_count", "total_variance", "is_ongoing") == [
        (4, "213", True)
    ]
    assert values(
        variances.provider_running_balance(spark, data_dir),
        "activity_date",
        "balance",
        "open_since",
    ) == [
        (january_date(2), "100", january_date(2)),
        (january_date(9), "1", None),
        (january_date(12), "8", january_date(12)),
        (january_date(20), "1", None),
    ]


def test_lines_without_claim_id_match_in_order_and_gl_statuses_are_audited(
    spark, folder
):
    data_dir = folder(
        [line(None), line("C2", "90"), line(None)],
        payments=[payment(claim_id) for claim_id in ("C1", "C2", "C3", "C4")],
        gl_claim_status=[
            mark("C1"),
            mark("C2"),
            mark("C3", status="PENDING"),
            mark("C4"),
        ],
    )
    matches_df = variances.claim_gl_match(spark, data_dir)
    assert values(matches_df, "claim_id", "position") == [
        ("C1", 0),
        ("C2", 1),
        ("C3", 2),
        ("C4", None),
    ]
    assert values(variances.gl_mark_audit(spark, data_dir), "claim_id", "finding") == [
        ("C2", "MATCHED_WITH_OTHER_AMOUNT"),
        ("C3", "BOOKED_BUT_NOT_MATCHED"),
        ("C4", "MATCHED_WITHOUT_LINE"),
    ]


def test_returned_payment_is_reported_until_fully_credited(spark, folder):
    gl_lines = [
        line("C1"),
        line("C1", None, credit="100"),
        line("C2"),
        line("C2", None, credit="60"),
        line("C3"),
    ]
    payments = [
        payment("C1", status="REJECTED"),
        payment("C2", status="REVERSED"),
        payment("C3"),
    ]
    uncredited_df = variances.uncredited_returns(
        spark, folder(gl_lines, payments=payments)
    )
    assert values(uncredited_df, "claim_id", "overstated") == [("C2", "40")]


def test_refetch_plan_includes_fetches_with_page_gaps_or_truncation(spark, folder):
    pages = [
        page(1, [], fetch=1),
        page(2, [], fetch=2, number=150),
        page(3, [], fetch=3, more=True),
    ]
    refetch_df = reconciliation.gl_refetch_plan(spark, folder(gl_pages=pages))
    assert values(
        refetch_df, "incomplete_fetches", "lost_pages", "requests", "minutes"
    ) == [(2, 149, 151, 2)]


def test_cash_is_in_transit_until_settlement_date(spark, folder):
    payments = [
        payment("C1", "10", january_date(2), status="SETTLED", settled=january_date(4)),
        payment("C2", "5", january_date(3), status="SETTLED", settled=january_date(5)),
        payment("C3", "99", january_date(3), status="SETTLED"),
    ]
    daily_df = finance.daily_cash_in_transit(
        spark, folder(payments=payments), date(2024, 1, 1), date(2024, 1, 5)
    )
    daily_metrics = [metrics for _, *metrics in values(daily_df, *daily_df.columns)]
    assert daily_metrics == [
        [0, 0, "0"],
        [1, 1, "10"],
        [2, 1, "15"],
        [1, 1, "5"],
        [0, 0, "0"],
    ]


def test_spike_must_exceed_five_times_trailing_mean(spark, folder):
    history = [
        payment(f"{npi}{day}", "10", january_date(day), npi)
        for npi in ("P1", "P2")
        for day in range(2, 7)
    ]
    data_dir = folder(
        payments=[
            *history,
            payment("A", "50", january_date(30)),
            payment("B", "50.01", january_date(30), "P2"),
        ]
    )
    assert values(
        providers.provider_payment_spikes(spark, data_dir),
        "provider_npi",
        "history_days",
    ) == [("P2", 5)]


def test_providers_are_grouped_transitively_by_shared_accounts(spark, folder):
    accounts = [
        ("P3", "a"),
        ("P2", "a"),
        ("P2", "b"),
        ("P1", "b"),
        ("P4", ""),
        ("P5", ""),
        (None, "a"),
    ]
    data_dir = folder(
        provider_accounts=[account(*row) for row in accounts],
        payments=[payment("C1", provider="P2")],
    )
    groups_df = providers.payee_groups(spark, data_dir).drop("provider_npi").distinct()
    assert values(groups_df, *groups_df.columns) == [
        ("P1", 3, 2, "100"),
        ("P4", 1, 0, "0"),
        ("P5", 1, 0, "0"),
    ]


def test_authorization_audit_uses_version_as_of_run_start(spark, folder):
    versions = [
        version("C1", "2.665", "2024-01-15 14:00"),
        version("C1", "2.67", "2024-01-15 14:00:01"),
        version("C2", "2.67", "2024-01-15 15:00"),
        version("C3", "2.67"),
    ]
    payments = [payment(claim_id, "2.67") for claim_id in ("C1", "C2", "C3")]
    data_dir = folder(adjudications=versions, payments=payments, batch_runs=[run()])
    findings_df = audits.payment_authorization_audit(spark, data_dir)
    assert values(findings_df, "claim_id", "finding") == [
        ("C1", "ROUNDED_HALF_UP"),
        ("C2", "NO_VERSION"),
    ]


def test_sampling_point_on_boundary_selects_earlier_payment(spark, folder):
    data_dir = folder(
        payments=[
            payment("C1", "5"),
            payment("C2", "9.99"),
            payment("C3", "-50"),
            payment("C4", "20.01"),
        ]
    )
    sample_df = compliance.monetary_unit_sample(
        spark, data_dir, start=Decimal(5), interval=Decimal(10)
    )
    assert values(sample_df, "claim_id", "running_total", "hits") == [
        ("C1", "5", 1),
        ("C4", "35", 3),
    ]
