"""End-to-end CLI tests covering arguments, stored results and exit codes."""

from pathlib import Path

import pytest

from remitflow.cli import EXIT_HELD, EXIT_REFUSED, main
from remitflow.queries.catalog import discover_queries, get_query_summary
from remitflow.streaming.records import record_states
from tests.rows import (
    account,
    confirmation_file,
    append_input_file,
    write_response_file,
    line,
    page,
    payment,
    record,
    rejection_file,
    values,
    version,
    write_tables,
)

DAY = "2024-01-15"
PAYER_ARGS = "--company-id 42 --company-name ACME --payer-tag ACME"


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        adjudications=[version("C1"), version("C2", at="2024-01-16 09:00")],
        provider_accounts=[account()],
        payments=[payment("C0", day="2024-01-12")],
        payment_records=[record("C1")],
        gl_pages=[page(1, [line("C1")])],
    )


@pytest.fixture
def job(spark, store, data):
    return lambda command: main(
        [*command.split(), "--data", data, "--store", store.root], spark
    )


def test_held_batch_is_backfilled_settled_and_reconciled(store, job, tmp_path, capsys):
    assert (
        job(
            f"payment-day --date 2024-01-15 --clock 2024-01-15T17:00-05:00 {PAYER_ARGS}"
        )
        == EXIT_HELD
    )
    assert (
        job(
            f"catch-up --first 2024-01-15 --last 2024-01-16 --clock 2024-01-16T15:00 {PAYER_ARGS}"
        )
        == 0
    )
    assert sorted(path.name for path in Path(store.root).glob("ach/*/*.ach")) == [
        "ACME_ACH_20240115.ach",
        "ACME_ACH_20240116.ach",
    ]

    write_response_file(
        tmp_path / "inbox", confirmation_file(1, [("C1", "2024-01-17")])
    )
    assert (
        job(f"apply-responses --date 2024-01-15 --response-folder {tmp_path}/inbox")
        == 0
    )
    assert job("reconcile --clock 2024-01-16T12:00") == 0
    assert "Variance for NPI P1: $100.00" in capsys.readouterr().out
    assert job("reconcile --date 2024-01-15 --through 2024-01-16 --count-settled") == 0
    assert values(store.variance_report.read(), "payment_date", "status") == [
        ("2024-01-15", "MATCHED"),
        ("2024-01-16", "REVIEW"),
    ]


def test_fact_stream_and_encryption_commands(spark, store, job, tmp_path):
    # Dummy key of 32 zero bytes.
    (tmp_path / "key").write_bytes(bytes(32))
    assert [
        job("load-fact"),
        job("stream record-merge"),
        job(f"protect --key-file {tmp_path}/key"),
    ] == [0, 0, 0]
    assert (
        values(store.payment_fact.read(), "claim_id")
        == values(record_states(store).read(), "claim_id")
        == ["C1"]
    )
    assert (
        "member_id" not in spark.read.parquet(store.path("protected_payments")).columns
    )


def test_queries_are_listed_and_run_by_name(spark, data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "pending_claim_count: Count the payable" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "pending_claim_count",
                "--data",
                data,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "pending_rows") == [1, 1]


def test_query_accepts_date_parameter_overrides(spark, data, tmp_path):
    command = f"query unpaid_liability_aging --data {data} --output {tmp_path}/out --set".split()
    assert main([*command, "year=2024"], spark) == EXIT_REFUSED
    assert main([*command, "month_ends=2024-01-15,2024-06-30"], spark) == 0
    aging_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(aging_df, "month_end", "age_band", "claim_count") == [
        ("2024-01-15", "0-7", 1),
        ("2024-06-30", "61+", 2),
    ]


def test_stream_applies_json_files_incrementally_and_preserves_earlier_rejection(
    store, job, tmp_path
):
    responses = [
        rejection_file(1, [("C0", "REJ-01")], "2024-01-12"),
        confirmation_file(2, [("C0", DAY)], "2024-01-12"),
    ]
    for response in responses:
        write_response_file(tmp_path / "inbox", response)
        assert job(f"stream status-updates --response-folder {tmp_path}/inbox") == 0
    assert values(store.payments.read(), "payment_status", "settlement_date") == [
        ("REJECTED", DAY)
    ]


def test_stream_applies_redelivery_with_same_filename_and_quarantines_empty_file(
    store, job, tmp_path
):
    for claims in ([], "", [("C0", DAY)]):
        write_response_file(
            tmp_path / "inbox", confirmation_file(1, claims, "2024-01-12")
        )
        assert job(f"stream status-updates --response-folder {tmp_path}/inbox") == 0
    assert values(store.payments.read(), "payment_status") == ["SETTLED"]
    assert values(store.quarantined_responses.read(), "reason") == ["EMPTY_BODY"]


def test_released_batch_is_excluded_from_preflight_query_and_checks(
    spark, store, data, job, tmp_path
):
    append_input_file(data, "provider_accounts", [account(number="99999")])
    assert (
        job(f"payment-day --date {DAY} --clock {DAY}T22:00 --net-debts {PAYER_ARGS}")
        == EXIT_HELD
    )
    release_args = f"release --store {store.root} --clock 2024-01-16T14:00 {PAYER_ARGS} --date".split()
    assert [main([*release_args, day], spark) for day in ("2024-01-14", DAY)] == [
        EXIT_REFUSED,
        0,
    ]

    assert (
        job(
            f"query ach_preflight_checks --set batch_date=2024-01-16 --output {tmp_path}/issues"
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/issues"), "issue", "claim_count") == [
        ("AMBIGUOUS_ACCOUNT", 1)
    ]
    assert (
        job(
            f"checks --date {DAY} --next-date 2024-01-16 --only PREFLIGHT --output {tmp_path}/findings"
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/findings"), "finding", "amount") == [
        ("AMBIGUOUS_ACCOUNT", "100")
    ]


def test_rejection_is_ingested_reissued_and_corrected_in_encrypted_store(
    spark, store, data, job, tmp_path
):
    # Dummy keys.
    (tmp_path / "old").write_bytes(bytes(32))
    (tmp_path / "new").write_bytes(bytes(range(32)))
    append_input_file(data, "payments", [payment("C1")])
    append_input_file(data, "response_files", [rejection_file(1, [("C1", "REJ-01")])])
    assert job(f"sweep-responses --store-key {tmp_path}/old") == 0
    rotate_command = f"rotate-key --store {store.root} --old-key {tmp_path}/old --new-key {tmp_path}/new"
    assert main(rotate_command.split(), spark) == 0
    assert (
        job(f"load-ledger --store-key {tmp_path}/old")
        == job("load-ledger")
        == EXIT_REFUSED
    )

    reissue_command = f"reissue --date 2024-01-18 --clock 2024-01-18T14:00 {PAYER_ARGS}"
    for command in (
        "load-ledger",
        "draft-journal --date 2024-01-31",
        reissue_command,
        "compact",
    ):
        assert job(f"{command} --store-key {tmp_path}/new") == 0
    assert [path.name for path in Path(store.root).glob("ach/*/*.ach")] == [
        "ACME_ACH_20240118_REISSUE.ach"
    ]
    assert len(list(Path(store.root).glob("journals/2024-01-31/page_no=1/*.json"))) == 1


def test_every_query_is_documented_with_its_summary():
    catalog = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in discover_queries().items()
        if f"| `{name}` | {get_query_summary(query)} |" not in catalog
    ] == []
