"""Tests for batch claim selection and payment amounts."""

from datetime import date

from remitflow.operators import ach, selection
from remitflow.schemas import AMOUNT
from tests.rows import DAY, account, make_inputs, payment, values, version


def select(spark, versions, accounts=(account(),), payments=(), days=(DAY,), **options):
    inputs = make_inputs(
        spark, adjudications=versions, provider_accounts=accounts, payments=payments
    )
    return selection.select_batches(
        inputs.adjudications, inputs.provider_accounts, inputs.payments, days, **options
    )


def test_selects_latest_payable_version_with_account(spark):
    revised_at = "2024-01-15 11:00"
    versions = [
        *(version(claim_id) for claim_id in ("revised", "denied", "moved", "tied")),
        version("revised", "80.005", revised_at, decision="PARTIAL"),
        version("denied", "0", revised_at, decision="DENIED"),
        version("moved", "70", revised_at, provider="no account"),
        version("tied", "60"),
        version("tied", None),
    ]
    assert values(select(spark, versions), "claim_id", AMOUNT) == [
        ("denied", "100"),
        ("moved", "100"),
        ("revised", "80"),
        ("tied", "60"),
    ]
    assert values(select(spark, versions, latest_first=True), "claim_id") == [
        "revised",
        "tied",
    ]


def test_excludes_already_paid_post_cutoff_and_unroutable_claims(spark):
    versions = [
        version("last second", at="2024-01-15 23:59:59.999999"),
        version("backlog", at="2023-06-01 09:00"),
        version("tomorrow", at="2024-01-16 00:00"),
        version("untimed", at=None),
        version("misspelled", decision="approved"),
        version("no provider", provider=None),
        version("rejected before"),
    ]
    batch_df = select(
        spark,
        versions,
        [account(), account(None)],
        [payment("rejected before", status="REJECTED")],
    )
    assert values(batch_df, "claim_id") == ["backlog", "last second"]


def test_unpayable_claims_are_quarantined_with_reason(spark):
    accounts = [
        account(),
        account("P2", None),
        account("P3", routing=None),
        account("P4", routing="0"),
        account("P4"),
    ]
    versions = [
        version("C1", None),
        *(version(f"C{n}", provider=f"P{n}") for n in (2, 3, 4)),
        version("C5", "-1"),
    ]
    batch_df = select(spark, versions, accounts)
    assert values(selection.filter_ready_to_pay(batch_df), "claim_id") == ["C5"]
    assert values(selection.filter_quarantined(batch_df), "claim_id", "reason") == [
        ("C1", "MISSING_AMOUNT"),
        ("C2", "MISSING_ACCOUNT"),
        ("C3", "MISSING_ROUTING"),
        ("C4", "SHORT_ROUTING"),
    ]


def test_each_claim_is_paid_in_earliest_eligible_batch(spark):
    friday = date(2024, 1, 12)
    monday = DAY
    tuesday = date(2024, 1, 16)
    versions = [
        version("revised", "1", "2024-01-12 09:00"),
        version("revised", "2", "2024-01-15 09:00"),
        version("weekend", "3", "2024-01-13 09:00"),
        version("weekend", "4", "2024-01-14 09:00"),
        version("repaired", "5", "2024-01-11 09:00"),
        version("repaired", None, "2024-01-12 09:00"),
        version("repaired", "6", "2024-01-16 09:00"),
    ]
    batches_df = selection.filter_ready_to_pay(
        select(spark, versions, days=[tuesday, friday, monday])
    )
    assert values(batches_df, "batch_date", "claim_id", AMOUNT) == [
        ("2024-01-12", "revised", "1"),
        ("2024-01-15", "weekend", "4"),
        ("2024-01-16", "repaired", "6"),
    ]


def test_claim_amounts_are_rounded_before_aggregation(spark):
    batch_df = select(spark, [version("C1", "0.005"), version("C2", "0.005")])
    assert values(
        ach.aggregate_provider_totals(batch_df), "claim_count", "total_cents"
    ) == [(2, 0)]
