"""Tests for reconciliation variances, status thresholds and report persistence."""

from datetime import datetime

from remitflow import policy
from remitflow.operators.reconciliation import reconcile, build_exception_messages
from remitflow.plans.reconciliation import reconcile_date, store_report
from remitflow.sources.ledger import read_entries
from tests.rows import DAY, line, page, payment, table, values


def build_report(spark, payments, gl_lines, **options):
    entries_df = read_entries(table(spark, "gl_pages", [page(1, gl_lines)]))
    return reconcile(table(spark, "payments", payments), entries_df, **options)


def test_variance_equal_to_threshold_gets_lower_severity(spark):
    variances = ["0", "1", "-1.000001", "10000", "10000.000001"]
    report_df = build_report(
        spark,
        [],
        [line("C1", amount, provider=f"P{i}") for i, amount in enumerate(variances)],
    )
    statuses = [status for _, status in values(report_df, "provider_npi", "status")]
    assert statuses == ["MATCHED", "MATCHED", "REVIEW", "REVIEW", "ALERT"]


def test_unmatched_providers_produce_exception_messages(spark):
    gl_lines = [
        line(None, "12000", provider=None),
        line(None, "345.605", provider=None, credit="9"),
        line(None, "5", day="never"),
    ]
    assert values(
        build_exception_messages(build_report(spark, [payment("C1", "50")], gl_lines)),
        "message",
    ) == [
        "LARGE VARIANCE for NPI None: $12,345.60 — escalate to Finance",
        "Variance for NPI P1: $50.00 — flagged for Finance review",
    ]


def test_settled_payment_causes_variance_unless_status_is_included(spark):
    payments_and_lines = ([payment("C1", "500", status="SETTLED")], [line("C1", "500")])
    assert values(build_report(spark, *payments_and_lines), "status") == ["REVIEW"]
    assert values(
        build_report(spark, *payments_and_lines, statuses=policy.ACTIVE_STATUSES),
        "status",
    ) == ["MATCHED"]


def test_rerun_overwrites_only_its_partition_and_empty_rerun_preserves_it(spark, store):
    def reconcile_yesterday(payments, today):
        run_time = datetime(2024, 1, today, 9)
        reconcile_date(
            store,
            table(spark, "payments", payments),
            table(spark, "gl_pages", []),
            run_time,
        )
        return values(store.variance_report.read(), "payment_date", "provider_npi")

    all_payments = [
        payment("C1"),
        payment("C2", provider="P2"),
        payment("C3", day="2024-01-16"),
    ]
    assert reconcile_yesterday(all_payments, today=16) == [
        ("2024-01-15", "P1"),
        ("2024-01-15", "P2"),
    ]
    reconcile_yesterday(all_payments, today=17)
    assert reconcile_yesterday(all_payments[1:], today=16) == [
        ("2024-01-15", "P2"),
        ("2024-01-16", "P1"),
    ]
    assert reconcile_yesterday([], today=16) == [
        ("2024-01-15", "P2"),
        ("2024-01-16", "P1"),
    ]

    store_report(store, build_report(spark, [], []), datetime(2024, 1, 18), clear=[DAY])
    assert values(store.variance_report.read(), "payment_date") == ["2024-01-16"]
