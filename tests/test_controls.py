"""Tests for data quality checks, deadlines and encryption."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import length, octet_length

from remitflow.operators import deadlines, privacy
from remitflow.plans import quality
from tests.rows import DAY, account, make_inputs, payment, run, table, values, version

NPI = "1000000001"
# Dummy key, human-readable so that tests can search for leaks.
KEY = b"made-up-key-for-tests-0123456789"


def test_invalid_rows_are_quarantined_with_violated_rules_and_counted(spark, store):
    valid = version("C1", provider=NPI)
    misspelled = version("C2", provider=NPI, decision=" approved")
    versions = [valid, misspelled, misspelled, version("C2", "-1", provider=NPI)]
    quality.check_adjudications(store, table(spark, "adjudications", versions))
    assert values(
        spark.read.parquet(store.path("quarantine/adjudications")), "copies", "rules"
    ) == [
        (1, ["NEGATIVE_AMOUNT", "TIED_VERSIONS"]),
        (2, ["MISSPELLED_DECISION", "REPEATED_ROW", "TIED_VERSIONS"]),
    ]
    assert dict(
        values(
            spark.read.parquet(store.path("checks/adjudication_rules")),
            "rule",
            "row_count",
        )
    ) == {
        "MISSPELLED_DECISION": 2,
        "NEGATIVE_AMOUNT": 1,
        "REPEATED_ROW": 1,
        "TIED_VERSIONS": 2,
    }


def test_valid_and_invalid_accounts_are_stored_separately(spark, store):
    accounts = [
        account(NPI),
        account(NPI),
        account("1000000002", "1"),
        account("1000000002", "2"),
        account(None, "3"),
    ]
    quality.check_accounts(store, table(spark, "provider_accounts", accounts))
    assert values(
        spark.read.parquet(store.path("sound_accounts")), "provider_npi", "copies"
    ) == [(NPI, 2)]
    assert values(
        spark.read.parquet(store.path("quarantine/accounts")), "account_number"
    ) == ["1", "2", "3"]


@pytest.mark.parametrize(("account_rows", "may_be_sent"), [(1, True), (2, False)])
def test_staged_batch_passes_validation_only_without_duplicates(
    spark, store, caplog, account_rows, may_be_sent
):
    inputs = make_inputs(
        spark,
        adjudications=[version("C1")],
        provider_accounts=[account()] * account_rows,
    )
    assert quality.check_staged_batch(store, inputs, DAY).isEmpty() is may_be_sent
    assert values(
        spark.read.parquet(store.path(f"checks/staged_verdict/{DAY}")), "may_be_sent"
    ) == [may_be_sent]
    assert ("must not be sent" in caplog.text) is not may_be_sent


def test_file_submitted_at_or_after_cutoff_is_processed_next_business_day(spark):
    submission_times = [
        "2024-01-15 21:59:59",
        "2024-01-16 22:00",
        "2024-01-19 22:00",
        "2024-01-20 15:00",
        "2024-07-01 21:00",
    ]
    runs_df = table(
        spark,
        "batch_runs",
        [run(timestamp[:10], timestamp) for timestamp in submission_times],
    )
    report_df = deadlines.build_cutoff_report(
        runs_df,
        table(spark, "payments", [payment("C1"), payment("C2", day="2024-01-16")]),
    )
    assert values(
        report_df, "batch_date", "is_late", "processing_date", "delayed_claims"
    ) == [
        ("2024-01-15", False, "2024-01-15", 0),
        ("2024-01-16", True, "2024-01-17", 1),
        ("2024-01-19", True, "2024-01-22", 0),
        ("2024-01-20", False, "2024-01-22", 0),
        ("2024-07-01", True, "2024-07-02", 0),
    ]


def test_payment_retention_end_date_is_inclusive(spark):
    payments_df = table(
        spark,
        "payments",
        [payment("C1", day="2024-02-27"), payment("C2", day="2024-02-29")],
    )
    assert values(
        deadlines.compute_retention_status(payments_df, date(2031, 2, 28)),
        "keep_until",
        "expired",
        "days_left",
    ) == [
        ("2031-02-27", True, -1),
        ("2031-02-28", False, 0),
    ]


def test_member_id_encryption_round_trips_only_with_correct_key(spark, store):
    member_ids = ["MEMBER-0001", "MEMBER-0001", " mémber 🧾", "", None]
    payments_df = table(
        spark,
        "payments",
        [payment(f"C{n}", member=member_id) for n, member_id in enumerate(member_ids)],
    )
    encrypted_df = store.save(
        "protected", privacy.encrypt_columns(payments_df, ["member_id"], KEY)
    )

    decrypted_df = privacy.decrypt_columns(encrypted_df, ["member_id"], KEY)
    assert values(decrypted_df, *payments_df.columns) == values(
        payments_df, *payments_df.columns
    )
    assert encrypted_df.select("member_id_encrypted").distinct().count() == len(
        member_ids
    )
    assert values(
        decrypted_df, length("member_id_encrypted") - octet_length("member_id")
    ) == [12 + 16] * 4 + [None]
    stored_bytes = b"".join(
        path.read_bytes() for path in Path(store.path("protected")).iterdir()
    )
    assert KEY not in stored_bytes and b"MEMBER" not in stored_bytes
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        privacy.decrypt_columns(encrypted_df, ["member_id"], KEY[::-1]).collect()


def test_key_must_be_32_bytes_and_does_not_leak_into_query_plans(spark, capsys):
    payments_df = table(spark, "payments", [payment("C1")])
    with pytest.raises(ValueError, match="32 bytes"):
        privacy.encrypt_columns(payments_df, ["member_id"], KEY[:16])
    encrypted_df = privacy.encrypt_columns(payments_df, ["member_id"], KEY)
    encrypted_df.collect()
    encrypted_df.explain("extended")
    plans = capsys.readouterr().out.lower()
    assert "aes" in plans and KEY.hex() not in plans and KEY.decode() not in plans
