"""Tests for the bank files and remittance documents written to storage."""

import json
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit, replace

from remitflow.errors import DuplicateKeyError
from remitflow.operators import ach
from remitflow.plans.bank_files import (
    rebuild_bank_files,
    write_batch_files,
    write_remittances,
)
from remitflow.policy import EXAMPLE_ORIGINATOR, Originator
from remitflow.sources.bank_files import audit_files, read_lines
from tests.rows import account, payment, table, values

# Hand-written expected output for one provider owed 123.46. Dots represent spaces.
GOLDEN_FILE = """\
101.1234567890EXAMPLE.HEALTH.PLAN....24011500094101...........................................
5220EXAMPLE.HEALTH.PLAN1234567890CLMPAY240115...112345678900000001............................
62201234567812345............0000012346CLAIM.PAYMENT..EXAMPLE0123456780000001
8200000000000010000000123460000000000001234567890.......................................0000001
9000001000001......00000001000000012346000000000000...........................................
""".replace(".", " ")


def claims(spark, payments, accounts=(account(),)):
    return ach.recorded_claims(
        table(spark, "payments", payments), table(spark, "provider_accounts", accounts)
    )


def read_bank_file_contents(store):
    return {
        str(path.relative_to(store.root)): path.read_text()
        for path in Path(store.root).glob("ach*/*/[!.]*")
    }


def test_rerun_overwrites_bank_file_and_matches_golden_file(spark, store):
    write_batch_files(store, claims(spark, [payment("C1", "1")]), EXAMPLE_ORIGINATOR)
    batch_df = claims(
        spark,
        [payment("C1", "100.00"), payment("C2", "23.46")],
        [account(routing="012345678")],
    )
    write_batch_files(store, batch_df, EXAMPLE_ORIGINATOR)
    assert read_bank_file_contents(store) == {
        "ach/2024-01-15/EXAMPLE_ACH_20240115.ach": GOLDEN_FILE
    }


def test_entries_are_ordered_by_min_claim_id_without_truncating_accounts_or_amounts(
    spark, store
):
    payments = [
        payment("C1", "-7", provider="P9"),
        payment("C2", "123456789012"),
        payment("C3", "2", provider="P9"),
    ]
    accounts = [account("P9", "Nº🧾"), account("P1", "1" * 19, "0123456729")]
    lines_df = write_batch_files(
        store, claims(spark, payments, accounts), Originator("42", "ACME", "AC")
    )
    assert values(lines_df.where("record_type = '6'"), "line_no", "line") == [
        (3, f"622012345672{'Nº🧾':<17}-000000500CLAIM PAYMENT  AC     0420000001"),
        (4, f"622012345672{'1' * 19}12345678901200CLAIM PAYMENT  AC     0420000002"),
    ]
    assert read_bank_file_contents(store)[
        "ach/2024-01-15/AC_ACH_20240115.ach"
    ].startswith(f"101 {'42':<10}{'ACME':<23}240115")


def test_uniform_width_produces_fixed_width_records(spark):
    entries_df = ach.build_numbered_entries(claims(spark, [payment("C1")]))
    originator = Originator(uniform_width=True)
    lines_df = ach.build_file_lines(entries_df, originator)
    assert values(lines_df, length("line")) == [94] * 5
    assert values(audit_files(lines_df, entries_df, originator), "is_sound") == [True]


def test_writes_no_file_for_empty_batch_or_duplicate_claim(spark, store):
    assert write_batch_files(store, claims(spark, []), EXAMPLE_ORIGINATOR).isEmpty()
    with pytest.raises(DuplicateKeyError):
        write_batch_files(
            store, claims(spark, [payment("C1"), payment("C1")]), EXAMPLE_ORIGINATOR
        )
    assert read_bank_file_contents(store) == {}


@pytest.mark.parametrize(
    ("original", "forged", "is_sound"),
    [
        ("unchanged", "", True),
        ("0000010000CLAIM", "0000010001CLAIM", False),
        ("7212345 ", "7299999 ", False),
        ("622", "722", False),
        ("820000000000001", "820000000000002", False),
        ("      00000001", "      00000009", False),
    ],
)
def test_audit_detects_tampered_file(spark, original, forged, is_sound):
    entries_df = ach.aggregate_provider_totals(
        claims(spark, [payment("C1")])
    ).withColumn("entry_seq", lit(1))
    tampered_line = replace("line", lit(original), lit(forged))
    lines_df = ach.build_file_lines(entries_df, EXAMPLE_ORIGINATOR).withColumn(
        "line", tampered_line
    )
    assert values(
        audit_files(lines_df, entries_df, EXAMPLE_ORIGINATOR), "is_sound"
    ) == [is_sound]


@pytest.mark.parametrize(
    ("number", "is_sound"),
    [("12\n34", True), (f"12\n{GOLDEN_FILE.splitlines()[2]}\n", False)],
)
def test_audit_detects_entry_injected_via_newline_in_account_number(
    spark, store, number, is_sound
):
    batch_df = claims(spark, [payment("C1")], [account(number=number)])
    write_batch_files(store, batch_df, EXAMPLE_ORIGINATOR)
    audit_df = audit_files(
        read_lines(spark, store.bank_file_folder),
        ach.build_numbered_entries(batch_df),
        EXAMPLE_ORIGINATOR,
    )
    assert values(audit_df, "is_sound") == [is_sound]


def test_manifest_matches_files_read_in_multiple_splits(
    spark, store, configure, many_tasks
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    configure({"spark.sql.files.maxRecordsPerFile": "5"})
    payments = [
        payment(f"C{n:02}", str(n), f"2024-01-1{5 + n % 2}", f"P{n}") for n in range(40)
    ]
    payments.append(payment("alone", day="2024-01-17", provider="P0"))
    accounts_df = table(
        spark, "provider_accounts", [account(f"P{n}", str(n)) for n in range(1, 40)]
    )
    manifest_df = rebuild_bank_files(
        store, table(spark, "payments", payments), accounts_df, EXAMPLE_ORIGINATOR
    )

    digests = {
        key: sha256(text.removesuffix("\n").encode()).hexdigest()
        for key, text in read_bank_file_contents(store).items()
    }
    assert dict(values(manifest_df, "file_key", "content_sha256")) == digests
    assert values(manifest_df, "entry_count", "total_cents", "skipped_claims") == [
        (19, 38000, 1),
        (20, 40000, 0),
    ]
    assert values(
        spark.read.parquet(store.path("quarantine/rebuilt_payments")), "claim_id"
    ) == ["C00", "alone"]


def test_remittances_are_paginated_without_member_ids_and_overwritten_by_date(
    spark, store, many_tasks
):
    def read_pages(day):
        part_files = Path(store.path(f"remittances/date={day}")).glob("*.json")
        documents = [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]
        return sorted(documents, key=lambda document: document["page_no"])

    write_remittances(
        store,
        table(spark, "payments", [payment("old"), payment("other", day="2024-01-16")]),
    )
    write_remittances(
        store,
        table(spark, "payments", [payment(f"C{n}", str(n)) for n in (5, 3, 1, 4, 2)]),
        page_size=2,
    )
    pages = read_pages("2024-01-15")
    assert [[claim["claim_id"] for claim in page["claims"]] for page in pages] == [
        ["C1", "C2"],
        ["C3", "C4"],
        ["C5"],
    ]
    assert [
        (page["page_count"], page["page_amount"], page["transfer_amount"])
        for page in pages
    ] == [
        (3, 3, 15),
        (3, 7, 15),
        (3, 5, 15),
    ]
    assert "M1" not in json.dumps(pages)
    assert len(read_pages("2024-01-16")) == 1
