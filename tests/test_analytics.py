"""Tests for the iterative and search-based analytics, checked against brute-force results."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

from remitflow import policy
from remitflow.analytics import variance_search
from remitflow.analytics.amount_limits import compute_normal_ranges
from remitflow.analytics.variance_search import propose_explanations
from remitflow.operators.components import connected_components
from remitflow.operators.ordered import MAX_GROUP_ROWS_CONF
from remitflow.operators.reconciliation import filter_exceptions, gap, reconcile
from remitflow.queries.common import load_ledger_lines
from tests.awkward import generate_edge_case_tables
from tests.rows import make_inputs, line, page, payment, table, values


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, many_tasks
):
    chain = [f"c{n:03}" for n in range(300)]
    spokes = [f"s{n}" for n in range(200)]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("", "é"), ("z", "z")]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "node string, other string")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        ["", "é"],
        chain,
        sorted(["hub", *spokes]),
        ["x", "y"],
    ]


def test_outlier_clipping_keeps_boundary_amounts_and_stops_after_ten_iterations(spark):
    amounts_by_npi = {
        "on the limit": ["0.10"] * 18 + ["0.70"] * 2,
        "just beyond": ["0.10"] * 19 + ["0.70"] * 2,
        "long tail": ["1"] * 30 + [str(10**power) for power in range(1, 13)],
        "vast": ["1"] * 200 + ["9999999999999999.99"],
        "too few": ["1"] * 19 + ["0", "-1"],
    }
    payments = [
        payment(f"{npi}{n}", amount, provider=npi)
        for npi, amounts in amounts_by_npi.items()
        for n, amount in enumerate(amounts)
    ]
    ranges_df = compute_normal_ranges(table(spark, "payments", payments))
    assert values(ranges_df, "provider_npi", "rounds", "kept_count", "kept_max") == [
        ("just beyond", 1, 19, "0.1"),
        ("long tail", 10, 32, "100"),
        ("on the limit", 0, 20, "0.7"),
        ("vast", 1, 200, "1"),
    ]


def propose_variance_explanations(spark, **tables):
    inputs = make_inputs(spark, **tables)
    return propose_explanations(inputs.payments, load_ledger_lines(inputs))


def test_classifies_each_kind_of_ledger_discrepancy(spark):
    amounts = dict(
        fine="3",
        anonymous="4",
        missing="5",
        twice="20",
        typo="100",
        late="400",
        astray="1000",
    )
    payments = [
        *(payment(*item) for item in amounts.items()),
        payment("returned", "3000", status="REJECTED"),
    ]
    lines = [
        line("fine", "3"),
        line(None, "4"),
        *[line("twice", "20")] * 2,
        line("typo", "10"),
        line("late", "400", "2024-01-16"),
        line("astray", "1000", provider=None),
        line("returned", "3000"),
        line("ADJ", "9000"),
        line("ghost", "30000"),
        line(None, "90000"),
    ]
    proposals_df = propose_variance_explanations(
        spark, payments=payments, gl_pages=[page(1, lines)]
    )
    assert values(proposals_df, "item_kind", "claim_id", "amount") == [
        ("ADJUSTMENT", None, "9000"),
        ("AMOUNT_DIFFERS", "typo", "-90"),
        ("ANONYMOUS_LINE", None, "90000"),
        ("NO_SUCH_PAYMENT", "ghost", "30000"),
        ("PAYMENT_NOT_POSTED", "astray", "-1000"),
        ("PAYMENT_NOT_POSTED", "late", "-400"),
        ("PAYMENT_NOT_POSTED", "missing", "-5"),
        ("POSTED_ON_OTHER_DATE", "late", "400"),
        ("POSTED_REPEATEDLY", "twice", "20"),
        ("POSTED_TO_OTHER_PROVIDER", "astray", "1000"),
        ("RETURNED_PAYMENT", "returned", "3000"),
    ]


def test_proposes_one_or_two_items_when_brute_force_finds_them(spark, many_tasks):
    rng = Random(5)
    debits_by_npi = {
        f"P{n}": [
            Decimal(rng.randrange(-40, 41, 3)) / 4 for _ in range(rng.randint(1, 7))
        ]
        for n in range(150)
    }
    lines = [
        line("ADJ", str(debit), provider=npi)
        for npi, debits in debits_by_npi.items()
        for debit in debits
    ]
    proposed = defaultdict(list)
    for row in propose_variance_explanations(
        spark, gl_pages=[page(1, lines)]
    ).collect():
        proposed[row.provider_npi].append(row.amount)

    for npi, debits in debits_by_npi.items():
        matching_sizes = [
            size
            for size in (0, 1, 2)
            if any(
                abs(sum(debits) - sum(subset)) <= 1
                for subset in combinations(debits, size)
            )
        ]
        assert abs(sum(debits) - sum(proposed[npi])) <= 1
        assert (
            len(proposed[npi]) == matching_sizes[0]
            if matching_sizes
            else len(proposed[npi]) > 2
        )
    assert {1, 2, 3} <= set(map(len, proposed.values()))


def test_proposals_exclude_offsetting_items(spark):
    lines = [
        line("ADJ", debit)
        for debit in ("5000", "-5000", "900", "-900", "40", "20", "10")
    ]
    assert values(
        propose_variance_explanations(spark, gl_pages=[page(1, lines)]), "amount"
    ) == ["10", "20", "40"]


def test_proposals_of_any_size_have_no_redundant_item_or_pair(spark):
    rng = Random(6)
    magnitudes = [
        "0.004",
        "0.3",
        "0.7",
        "1.5",
        "5",
        "5.01",
        "5.6",
        "6.9",
        "40",
        "41.2",
        "300",
    ]
    debits_by_npi = {
        f"P{n}": [rng.choice(["", "", "-"]) + rng.choice(magnitudes) for _ in range(n)]
        for n in range(1, 60)
    }
    debits_by_npi["crowded"] = ["5"] * 700 + ["-5.001"] * 690 + ["0.0001"] * 500
    lines = [
        line("ADJ", debit, provider=npi)
        for npi, debits in debits_by_npi.items()
        for debit in debits
    ]
    proposed = defaultdict(list)
    for row in propose_variance_explanations(
        spark, gl_pages=[page(1, lines)]
    ).collect():
        proposed[row.provider_npi].append(row.amount)

    for npi, debits in debits_by_npi.items():
        remainder = sum(map(Decimal, debits)) - sum(proposed[npi])
        assert abs(remainder) <= 1 and Counter(proposed[npi]) <= Counter(
            map(Decimal, debits)
        )
        assert all(
            abs(remainder + sum(subset)) > 1
            for size in (1, 2)
            for subset in combinations(proposed[npi], size)
        )
    assert proposed["crowded"] == [5] * 10


def test_removes_hundreds_of_nearly_offsetting_pairs_in_one_distributed_pass(
    spark, monkeypatch
):
    original_removals = variance_search._removals
    calls = []

    def single_call_removals(levels, tolerance):
        assert not calls
        calls.append(levels)
        return original_removals(levels, tolerance)

    monkeypatch.setattr(variance_search, "_removals", single_call_removals)
    offsetting_debits = [
        debit
        for n in range(100, 3100, 10)
        for debit in (f"{n}.9", f"-{n}", f"-{n + 5}.9", f"{n + 5}")
    ]
    debits_by_npi = {
        "P1": [*offsetting_debits, "10", "20", "9000"],
        "P2": [*offsetting_debits, "10", "20", "99999999999999999"],
    }
    lines = [
        line("ADJ", debit, provider=npi)
        for npi, debits in debits_by_npi.items()
        for debit in debits
    ]
    expected = [
        (npi, debit) for npi, debits in debits_by_npi.items() for debit in debits[-3:]
    ]
    assert (
        values(
            propose_variance_explanations(spark, gl_pages=[page(1, lines)]),
            "provider_npi",
            "amount",
        )
        == expected
    )


def test_oversized_groups_get_same_proposals_with_bounded_plan_size_estimates(
    spark, configure, monkeypatch
):
    original_removals = variance_search._removals
    size_estimates = []

    def size_checked_removals(levels, tolerance):
        size_estimates.append(
            levels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        assert size_estimates[-1] < 10**6
        return original_removals(levels, tolerance)

    rng = Random(7)
    lines = [
        line("ADJ", str(rng.randint(-60, 90) / 10), provider=f"P{n}")
        for n in range(40)
        for _ in range(14)
    ]
    expected_df = propose_variance_explanations(spark, gl_pages=[page(1, lines)])
    configure({MAX_GROUP_ROWS_CONF: "7"})
    monkeypatch.setattr(variance_search, "_removals", size_checked_removals)
    assert values(
        propose_variance_explanations(spark, gl_pages=[page(1, lines)]),
        *expected_df.columns,
    ) == values(expected_df, *expected_df.columns)
    assert len(size_estimates) > 2


def test_every_reconciliation_exception_has_a_proposal_summing_to_its_variance(spark):
    tables = generate_edge_case_tables(seed=4)
    inputs = make_inputs(spark, **tables)
    exceptions_df = filter_exceptions(
        reconcile(inputs.payments, load_ledger_lines(inputs), policy.ACTIVE_STATUSES)
    )
    items_by_exception = defaultdict(list)
    for row in propose_variance_explanations(spark, **tables).collect():
        items_by_exception[row.payment_date, row.provider_npi, row.gap].append(row)

    assert set(items_by_exception) == set(
        map(
            tuple, exceptions_df.select("payment_date", "provider_npi", gap()).collect()
        )
    )
    for first, *others in items_by_exception.values():
        assert first.item_count == 1 + len(others) and abs(first.remainder) <= 1
        assert (
            first.amount + sum(row.amount for row in others) + first.remainder
            == first.gap
        )
