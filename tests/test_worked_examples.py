"""Query tests on small synthetic tables with hand-calculated results, covering boundaries, ties and nulls.

The default date for test rows, 15 January 2024, is a Monday.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pytest import approx

from remitflow.queries.catalog import discover_queries
from tests.rows import (
    ROUTING,
    account,
    confirmation_file,
    line,
    mark,
    page,
    payment,
    record,
    rejection_file,
    run,
    values,
    version,
    write_tables,
)

MON, TUE, WED, THU, FRI = (f"2024-01-{day}" for day in range(15, 20))
JAN, FEB = "2024-01-01", "2024-02-01"
TEN, LATER = f"{MON} 10:00:00", f"{TUE} 10:00:00"

# Maps each query name to its input tables and full expected output, sorted ascending with nulls last.
EXAMPLES = {}


def example(query_name, expected, **tables):
    EXAMPLES[query_name] = tables, expected


example(
    "latest_adjudication",
    adjudications=[
        *(version("tie", amount) for amount in ("7", "5.0001", None, "7")),
        version("tie", "1", None),
        version("denied"),
        version("denied", None, LATER, decision="DENIED"),
        version("untimed", at=None, member=None),
    ],
    expected=[
        ("denied", "M1", "P1", None, "DENIED", "IN", LATER, 2),
        ("tie", "M1", "P1", "5.0001", "APPROVED", "IN", TEN, 4),
        ("untimed", None, "P1", "100", "APPROVED", "IN", None, 1),
    ],
)
example(
    "claim_version_history",
    adjudications=[
        version("C1", "9"),
        version("C1", "8"),
        version("C1", "8.0001", LATER),
        version("C1", None, f"{WED} 10:00"),
        version("C1", "1", None),
        version("untimed", at=None),
    ],
    expected=[
        ("C1", 1, TEN, LATER, False, "P1", "APPROVED", "8", None),
        (
            "C1",
            2,
            LATER,
            f"{WED} 10:00:00",
            False,
            "P1",
            "APPROVED",
            "8.0001",
            "0.0001",
        ),
        ("C1", 3, f"{WED} 10:00:00", None, True, "P1", "APPROVED", None, None),
    ],
)
example(
    "ach_preflight_checks",
    adjudications=[
        version(npi, amount, provider=npi)
        for npi, amount in {
            "fine": "99999999.99",
            "wide": "99999999.995",
            "zero": "0.005",
            "owes": "-0.01",
        }.items()
    ],
    provider_accounts=[
        *2 * [account("fine", "A-" + "1" * 15, ROUTING + "x")],
        account("wide", "1" * 18),
        account("zero", "", "012345678"),
        account("owes"),
        account("owes", None),
    ],
    expected=[
        ("owes", "AMBIGUOUS_ACCOUNT", 1, "-0.01"),
        ("owes", "NEGATIVE_TOTAL", 1, "-0.01"),
        ("wide", "ACCOUNT_TOO_LONG", 1, "100000000"),
        ("wide", "AMOUNT_TOO_WIDE", 1, "100000000"),
        ("zero", "BAD_ACCOUNT", 1, "0"),
        ("zero", "BAD_ROUTING", 1, "0"),
        ("zero", "ZERO_TOTAL", 1, "0"),
    ],
)
example(
    "manual_review_queue",
    payments=[payment("C1", status="SETTLED"), payment("C2", day=TUE)],
    response_files=2
    * [
        rejection_file(
            1,
            [("C1", code) for code in ("REJ-77", "rej-77", "REJ-82 ", None, "REJ-82")],
        )
    ]
    + [rejection_file(2, [("C1", "REJ-01"), ("C2", "REJ-77"), (None, "REJ-77")])],
    expected=[
        (1, 0, MON, "C1", "REJ-77", "P1", "100"),
        (1, 4, MON, "C1", "REJ-82", "P1", "100"),
        (2, 1, MON, "C2", "REJ-77", None, None),
    ],
)
example(
    "manual_review_aging",
    payments=[payment(claim) for claim in ("again", "open", "returned")],
    payment_records=[
        record("again", TUE),
        record("open"),
        record("open", TUE, at="2024-04-15 00:00"),
        record("returned", TUE),
        record("returned", TUE, at=f"{WED} 09:00", status="REJECTED"),
    ],
    response_files=2
    * [
        rejection_file(
            1,
            [("again", "REJ-77"), ("open", "REJ-82"), ("automatic", "REJ-01")],
            at=LATER,
        )
    ]
    + [
        rejection_file(
            2, [("open", "REJ-77"), ("returned", "REJ-77")], at="2024-04-07 23:59"
        ),
        rejection_file(3, [("unknown", "REJ-77")], at="2024-04-08 00:00"),
        rejection_file(4, [("not yet", "REJ-77")], at="2024-04-15 00:00"),
    ],
    expected=[
        ("again", MON, LATER, 1, "P1", "100", "PAID_AGAIN", None, None),
        ("open", MON, LATER, 2, "P1", "100", "OPEN", 90, "61+"),
        ("returned", MON, "2024-04-07 23:59:00", 1, "P1", "100", "OPEN", 8, "8-30"),
        ("unknown", MON, "2024-04-08 00:00:00", 1, None, None, "NO_PAYMENT", 7, "0-7"),
    ],
)
example(
    "debt_write_off",
    payments=[
        payment(f"{provider} {day}", amount, day, provider)
        for provider, amounts_by_day in {
            "anew": {MON: "-10", TUE: "10", WED: "-5"},
            "cleared": {MON: "-10", TUE: "10"},
            "growing": {TUE: "-10", WED: "0", FRI: "-5", "2024-04-16": "50"},
            "shrinking": {MON: "-10", WED: "4"},
        }.items()
        for day, amount in amounts_by_day.items()
    ],
    expected=[
        ("anew", "5", WED, None, 89, False),
        ("growing", "15", TUE, None, 90, True),
        ("shrinking", "6", MON, WED, 89, False),
    ],
)
example(
    "response_exceptions",
    payments=[
        payment("once"),
        payment("twice"),
        payment("both"),
        payment("other", day=TUE),
    ],
    response_files=2
    * [
        confirmation_file(
            1, [(claim, None) for claim in "once ONCE twice twice both both".split()]
        )
    ]
    + [rejection_file(2, [("both", None), ("other", None), ("other", None)])],
    expected=[
        (MON, "ONCE", "UNKNOWN_CLAIM", 1, 0, None),
        (MON, "both", "CONFLICTING", 2, 1, MON),
        (MON, "other", "WRONG_BATCH", 0, 2, TUE),
        (MON, "twice", "REPEATED", 2, 0, MON),
    ],
)
example(
    "unanswered_payments",
    payments=[
        payment(claim, day="2024-03-28")
        for claim in ("before", "misfiled", "on the dot")
    ]
    + [payment("future", day="2024-04-02"), payment("settled", status="SETTLED")],
    response_files=[
        rejection_file(1, [("before", None)], "2024-03-28", "2024-03-31 23:59"),
        confirmation_file(
            2,
            [("on the dot", None), ("before", None)],
            "2024-03-28",
            "2024-04-01 00:00",
        ),
        confirmation_file(3, [("misfiled", None)]),
    ],
    expected=[
        ("before", "P1", "2024-03-28", "100", "NOT_APPLIED", "2024-03-31 23:59:00", 2),
        ("future", "P1", "2024-04-02", "100", "NO_RESPONSE", None, 0),
        ("misfiled", "P1", "2024-03-28", "100", "NO_RESPONSE", None, 2),
        ("on the dot", "P1", "2024-03-28", "100", "NO_RESPONSE", None, 2),
    ],
)
example(
    "response_file_arrivals",
    batch_runs=[*(run(day, f"{day} 10:00") for day in (MON, TUE, WED)), run(THU)],
    response_files=[
        *2 * [confirmation_file(1, None, MON, f"{MON} 22:00")],
        rejection_file(2, [], MON, f"{MON} 22:01"),
        confirmation_file(3, [], TUE, f"{TUE} 22:01"),
    ],
    expected=[
        (
            day,
            f"confirmations/{day}/ACH_{date_key}_CONFIRM.json",
            f"rejections/{day}/ACH_{date_key}_REJECT.json",
            *rest,
        )
        for day, date_key, *rest in [
            (MON, "20240115", 1, 1, 1, f"{MON} 22:00:00", "ON_TIME"),
            (TUE, "20240116", 1, 0, 1, f"{TUE} 22:01:00", "LATE"),
            (WED, "20240117", 0, 0, 0, None, "MISSING"),
        ]
    ],
)
example(
    "reconciliation_summary",
    payments=[
        payment("C1"),
        payment("C2"),
        payment("C3", provider="P2"),
        payment("C4", status="SETTLED"),
    ],
    gl_pages=2
    * [
        page(
            1,
            [
                line("C1", "195"),
                line("C3", "101", provider="P2"),
                line(None, "5", provider=None),
            ],
        )
    ]
    + [page(2, [line("C2", day="")])],
    expected=[
        (MON, "MATCHED", 1, 1, "100", "101", "1"),
        (MON, "REVIEW", 2, 2, "200", "200", "10"),
    ],
)
example(
    "variance_causes",
    payments=[
        payment("S", status="SETTLED"),
        payment("R", status="REVERSED"),
        payment("M", "0.5", TUE),
    ],
    adjudications=[version("U"), version("U", "1"), version("S")],
    gl_pages=[
        page(
            1,
            [
                line("S"),
                line("R"),
                line("U", "30"),
                line("M", "20"),
                line("ghost", "-0.000001"),
            ],
        ),
        page(2, [line("U", "4", provider=None), line(None, "-9", provider=None)]),
    ],
    expected=[
        (MON, "P1", "249.999999", "100", "100", "30", "20", "-0.000001", "SETTLED"),
        (MON, None, "-5", "0", "0", "4", "0", "-9", "UNEXPLAINED"),
    ],
)
example(
    "duplicate_gl_postings",
    payments=[payment("twice", status="REJECTED"), payment("once")],
    gl_pages=2
    * [
        page(
            1,
            [
                line("twice"),
                line("once"),
                line("once", "0"),
                line("once", "-5"),
                line("once", day=""),
            ],
        )
    ]
    + [
        page(
            2,
            [line("twice again", "0.000001", WED, "P2"), line("ghost"), line("ghost")],
        )
    ],
    expected=[("twice", "P1", 2, "100.000001", "0.000001", MON, WED)],
)
example(
    "late_adjudications",
    batch_runs=[run()],
    payments=[payment("paid")],
    adjudications=[
        version("on the dot", at=f"{MON} 14:00"),
        version("just late", None, f"{MON} 14:00:59.999999"),
        *(version("tie", amount, f"{MON} 23:59") for amount in ("3", "2.665")),
        version("tie", "1", f"{MON} 15:00"),
        version("paid", at=f"{MON} 15:00"),
        version("denied", at=f"{MON} 15:00", decision="DENIED"),
        version("no run", at=f"{TUE} 15:00"),
    ],
    expected=[
        (MON, "just late", "P1", f"{MON} 14:00:59.999999", None, 0),
        (MON, "tie", "P1", f"{MON} 23:59:00", "2.66", 599),
    ],
)
example(
    "rounding_drift",
    adjudications=[
        version("C1", "2.665"),
        version("C1", None, LATER),
        version("C2", "2.675"),
        version("C2", "9.005"),
        version("C3", "-0.125", None, None),
        version("C4", "0.005", decision="DENIED"),
        version("C5", "1", provider="P2"),
    ],
    expected=[
        ("P1", 2, 1, "5.35", "5.34", "0.01"),
        ("P2", 1, 0, "1", "1", "0"),
        (None, 1, 1, "-0.13", "-0.12", "-0.01"),
    ],
)
example(
    "claims_without_accounts",
    provider_accounts=[account(), account(None)],
    payments=[payment("paid")],
    adjudications=[
        version("once banked"),
        version("once banked", at=LATER, provider="P9"),
        version("blocked", "50", provider="P8"),
        version("blocked", "2.665", "2024-03-29 23:59", "P9"),
        version("blocked", "1", "2024-03-30 00:00"),
        version("no amount", None, LATER, "P9"),
        version("nobody", provider=None),
        version("paid", provider="P9"),
    ],
    expected=[("P9", 2, "2.66", LATER), (None, 1, "100", TEN)],
)
example(
    "stale_approvals",
    provider_accounts=[account()],
    adjudications=[
        *map(version, ("undecided", "moved", "tie", "denied too late")),
        version("undecided", at=LATER, provider=None, decision=None),
        version("moved", at=LATER, provider=None),
        version("tie", "99", decision="DENIED"),
        version("denied too late", at="2024-03-30 00:00", decision="DENIED"),
    ],
    expected=[
        ("moved", "P1", "100", "PROVIDER_CHANGED", "APPROVED", None, LATER),
        ("tie", "P1", "100", "NOT_PAYABLE", "DENIED", "P1", TEN),
        ("undecided", "P1", "100", "NOT_PAYABLE", None, None, LATER),
    ],
)
example(
    "payment_corrections_due",
    payments=[
        *map(payment, ("denied", "more", "same", "pended", "unknown")),
        payment("back", status="REJECTED"),
    ],
    adjudications=[
        version("denied", None, decision="DENIED"),
        version("denied", at=None),
        version("more", "100.015", provider="P2"),
        version("more", "200"),
        version("same", "100.005"),
        version("pended", "5", decision="PENDED"),
        version("unknown", None),
        version("back", "5"),
    ],
    expected=[
        ("denied", "P1", "100", "0", "-100", "RECOVER"),
        ("more", "P1", "100", "100.02", "0.02", "TOP_UP"),
    ],
)
example(
    "claim_lifecycle",
    adjudications=[
        version("posted", decision="PENDED"),
        version("posted", at=LATER),
        version("waiting"),
        version("untimed", at=None),
    ],
    payments=[
        payment("posted", status="SETTLED", settled=WED),
        payment("sent"),
        payment("astray", status="SETTLED"),
    ],
    gl_claim_status=[
        *(mark("posted", posted=day) for day in (FRI, THU)),
        mark("posted", status="UNMATCHED", posted=TUE),
        mark("sent", posted=TUE),
        mark("astray", TUE, posted=TUE),
    ],
    expected=[
        ("astray", "SETTLED", None, None, MON, None, None, None),
        ("posted", "POSTED", TEN, LATER, MON, WED, THU, -1),
        ("sent", "SUBMITTED", None, None, MON, None, TUE, None),
        ("untimed", "NOT_PAYABLE", None, None, None, None, None, None),
        ("waiting", "AWAITING_PAYMENT", TEN, TEN, None, None, None, None),
    ],
)
example(
    "double_paid_claims",
    payments=[payment("thrice", "10")],
    payment_records=[
        *(
            record(claim, day)
            for claim in ("thrice", "reissued", "unknown")
            for day in (MON, MON, TUE)
        ),
        record("thrice", WED, status="SETTLED"),
        record("reissued", MON, status="REJECTED"),
        record("unknown", MON, status=None),
    ],
    expected=[
        ("thrice", "P1", 3, MON, WED, "20"),
        ("unknown", None, 2, MON, TUE, None),
    ],
)
example(
    "suspected_duplicate_payments",
    payments=[
        *map(payment, ("B", "a")),
        payment("c", day="2024-01-29"),
        payment("d", day="2024-02-13"),
        payment("e", day="2024-02-05", status="REJECTED"),
        *(payment(claim, member=None) for claim in "fg"),
        *(payment(claim, "0") for claim in "hi"),
    ],
    expected=[
        ("a", "B", "M1", "P1", "100", MON, 0),
        ("c", "a", "M1", "P1", "100", "2024-01-29", 14),
    ],
)
example(
    "payment_record_drift",
    payments=[*map(payment, ("same", "changed", "moved"))],
    payment_records=[
        record("same"),
        record("same", status=None),
        record("changed"),
        record("changed", at=LATER, status=None, reason=""),
        record("moved", TUE),
    ],
    expected=[
        (
            "changed",
            MON,
            "CHANGED",
            "payment_status,rejection_reason",
            "SUBMITTED",
            None,
        ),
        ("moved", MON, "ONLY_IN_PAYMENTS", None, "SUBMITTED", None),
        ("moved", TUE, "ONLY_IN_RECORDS", None, None, "SUBMITTED"),
    ],
)
example(
    "reissue_candidates",
    payments=[
        payment(claim, day="2024-04-01", status="REVERSED")
        for claim in ("waits", "tried", "made good")
    ]
    + [payment("nothing", "0", status="REJECTED")],
    payment_records=[
        record("waits", "2024-04-01"),
        record("tried", "2024-04-03"),
        record("tried", "2024-04-03", "2024-04-04 09:00", "REJECTED"),
        record("tried", "2024-04-05", status=None),
        record("made good", "2024-04-02"),
    ],
    expected=[
        ("tried", "P1", "100", "REVERSED", None, 2, "2024-04-05", 3),
        ("waits", "P1", "100", "REVERSED", None, 0, "2024-04-01", 7),
    ],
)
example(
    "sla_breaches",
    payments=[
        payment("in time", day=FRI, status="SETTLED", settled="2024-01-23"),
        payment("late", day=FRI, status="SETTLED", settled="2024-01-24"),
        payment("undated", status="SETTLED"),
        payment("due today", day="2024-03-28"),
        payment("overdue", day="2024-03-27"),
    ],
    batch_runs=[
        run("2024-03-07", reconciled="2024-03-08 14:00"),
        run("2024-03-08", reconciled="2024-03-11 13:01"),
        run("2024-03-11", reconciled="2024-03-14 03:59"),
        run("2024-03-28"),
        run("2024-03-29"),
    ],
    expected=[
        ("RECONCILIATION", "2024-03-08", None, None, "2024-03-11", "2024-03-11", 0),
        ("RECONCILIATION", "2024-03-11", None, None, "2024-03-12", "2024-03-13", 1),
        ("RECONCILIATION", "2024-03-28", None, None, "2024-03-29", None, 3),
        ("SETTLEMENT", FRI, "late", "P1", "2024-01-23", "2024-01-24", 1),
        ("SETTLEMENT", "2024-03-27", "overdue", "P1", "2024-03-29", None, 3),
    ],
)
example(
    "month_end_close",
    payments=[payment("C1", day="2024-01-31"), payment("C2", "30", status="REJECTED")],
    gl_pages=[
        page(
            1,
            [
                line("C1", day=FEB),
                line("C2", "30", credit="30"),
                line(None, "0.000001", provider=None),
            ],
        )
    ],
    expected=[
        ("MONTH", JAN, None, "130", "30", "30.000001", "30", "99.999999"),
        ("MONTH", FEB, None, "0", "0", "100", "0", "-100"),
        ("PROVIDER", JAN, "P1", "130", "30", "30", "30", "100"),
        ("PROVIDER", JAN, None, "0", "0", "0.000001", "0", "-0.000001"),
        ("PROVIDER", FEB, "P1", "0", "0", "100", "0", "-100"),
        ("TOTAL", None, None, "130", "30", "130.000001", "30", "-0.000001"),
    ],
)
example(
    "gl_status_aging",
    payments=[
        payment(day, "1", day)
        for day in ("2024-04-02", "2024-03-25", "2024-03-24", "2024-03-02", FEB)
    ]
    + [payment(claim) for claim in ("tie", "reopened", "blank")],
    gl_claim_status=[
        *(
            mark("tie", status=status, posted=TUE)
            for status in ("UNMATCHED", "MATCHED")
        ),
        mark("reopened"),
        *(
            mark("reopened", status="UNMATCHED", posted=TUE, variance=variance)
            for variance in ("-3", "2")
        ),
        mark("blank", status=None, variance=None),
    ],
    expected=[
        ("NO_MARK", "SUBMITTED", "0-7", 2, "2", "0"),
        ("NO_MARK", "SUBMITTED", "31-60", 1, "1", "0"),
        ("NO_MARK", "SUBMITTED", "61+", 1, "100", "0"),
        ("NO_MARK", "SUBMITTED", "8-30", 2, "2", "0"),
        ("UNMATCHED", "SUBMITTED", "61+", 1, "100", "3"),
    ],
)
example(
    "payment_cube",
    payments=[payment("C1", "1"), payment("C2", "2")],
    adjudications=[
        version("C1", network="OON"),
        version("C1", at=LATER, network="oon", decision="DENIED"),
    ],
    expected=[
        (
            month_bit + decision_bit + network_bit + status_bit,
            month,
            decision,
            network,
            status,
            count,
            1,
            amount,
        )
        for month_bit, month in [(0, JAN), (8, None)]
        for decision_bit, decision in [(0, "APPROVED"), (4, None)]
        for network_bit, cells in [
            (0, [("oon", 1, "1"), (None, 1, "2")]),
            (2, [(None, 2, "3")]),
        ]
        for status_bit, status in [(0, "SUBMITTED"), (1, None)]
        for network, count, amount in cells
    ],
)
example(
    "member_year_to_date",
    payments=[
        payment("C0", "7", "2023-12-31", "P0"),
        payment("C1"),
        payment("C2", "-30", "2024-03-01"),
        payment("C3", "5", "2024-03-31", "P2", "SETTLED"),
        payment("C4", day=FEB, status="REJECTED"),
        payment("C5", member=None),
    ],
    expected=[
        ("M1", "2023-12-01", 1, "7", "7", 1),
        ("M1", JAN, 1, "100", "100", 1),
        ("M1", "2024-03-01", 2, "-25", "75", 2),
    ],
)
example(
    "bank_rejection_rates",
    provider_accounts=[account(routing=routing) for routing in (None, "9", ROUTING)],
    payments=[
        *(
            payment(f"C{i}", status="REJECTED", reason=code)
            for i, code in enumerate(["REJ-82", "REJ-01", None, None])
        ),
        payment("sunday", day="2024-01-21", status="SETTLED", reason="REJ-77"),
        payment("unbanked", day="2024-01-22", provider="P2", status="SETTLED"),
        payment("open"),
    ],
    expected=[
        (ROUTING, MON, 5, 4, 1, "400", 0.8, "REJ-01"),
        (None, "2024-01-22", 1, 0, 0, "0", 0.0, None),
    ],
)
example(
    "settlement_lag_percentiles",
    payments=[
        payment(f"C{i}", day=FRI, status="SETTLED", settled=day and f"2024-01-{day}")
        for i, day in enumerate([19, 20, 21, 22, 22, 23, 23, 24, 25, 31, 18, None])
    ],
    expected=[(None, JAN, 10, 1, 4, 8, 8, 0.7)],
)
example(
    "provider_scorecard",
    adjudications=[
        *2 * [version("C1")],
        version("C2", provider="P2"),
        version("C2", at=LATER, decision="DENIED"),
        version("C3", provider=None),
    ],
    payments=[
        payment(amount, amount, provider="P2", status=status)
        for amount, status in [
            ("1", "SETTLED"),
            ("2", "REJECTED"),
            ("3", "REVERSED"),
            ("4", "SUBMITTED"),
        ]
    ],
    expected=[
        ("P1", 2, 0.5, 0.5, 0, "0", None, None),
        ("P2", 0, None, None, 4, "5", 0.25, "2"),
    ],
)
example(
    "top_providers_by_month",
    payments=[payment(f"C{i}", "4", provider=f"P{i:02}") for i in range(1, 26)]
    + [
        payment("feb", "5", FEB, "P25"),
        payment("owed", "-5", FEB, "new"),
        payment("apr", "1", "2024-04-01", "P25"),
    ],
    expected=[
        (JAN, rank, f"P{rank:02}", "4", approx(0.04), None) for rank in range(1, 21)
    ]
    + [
        (FEB, 1, "P25", "5", None, 25),
        (FEB, 2, "new", "-5", None, None),
        ("2024-04-01", 1, "P25", "1", 1.0, None),
    ],
)
example(
    "provider_risk_propagation",
    payments=[
        payment("C1", status="REVERSED"),
        *(payment(claim, provider="P2") for claim in ("C2", "C3")),
        payment("C4", provider="P3", status="REVERSED", member=None),
        payment("C5", provider="P3", status="REJECTED", member=None),
    ],
    expected=[("P1", 1, 1.0, 0.75), ("P2", 1, 0.0, 0.25), ("P3", 0, 0.5, 0.5)],
)
example(
    "stream_hourly_liability",
    adjudications=[
        *2 * [version("C1", "2.665", member=None)],
        version("C1", None, f"{MON} 10:59:59.999999"),
        version("C2", at=f"{MON} 11:00", decision="DENIED", network=None),
        version("C3", at=None),
    ],
    expected=[(TEN, "IN", 2, 2, "2.66"), (f"{MON} 11:00:00", None, 1, 0, "0")],
)
example(
    "stream_rejection_alerts",
    provider_accounts=[account()],
    payments=[payment("C1"), payment("unbanked", provider="P2")],
    response_files=[
        *2
        * [
            rejection_file(
                1,
                3 * [("C1", None), ("unbanked", None), ("ghost", None)],
                at=f"{TUE} 12:00",
            )
        ],
        confirmation_file(2, 16 * [("C1", None)], at=f"{TUE} 05:59"),
        confirmation_file(3, [("C1", None)], at=f"{MON} 18:00"),
    ],
    expected=[
        (f"{TUE} 00:00:00", ROUTING, 19, 3),
        (f"{TUE} 06:00:00", ROUTING, 3, 3),
        (f"{TUE} 12:00:00", ROUTING, 3, 3),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        result_df = discover_queries()[name](
            spark, write_tables(data_dir, **EXAMPLES[name][0])
        )
        return values(result_df, *result_df.columns)

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]
