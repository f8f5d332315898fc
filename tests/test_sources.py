"""Tests for table and JSON readers. The documents are synthetic, and several are intentionally malformed."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from remitflow.errors import SchemaMismatchError
from remitflow.plans.ingestion import load_gl_entries, ingest_responses
from remitflow.schemas import ADJUDICATIONS, AMOUNT, PAYMENTS
from remitflow.sources import ledger, responses
from remitflow.sources.tables import Inputs, conform_to_schema
from tests.rows import (
    DAY,
    confirmation_file,
    write_response_file,
    line,
    page,
    rejection_file,
    table,
    values,
    version,
)


def test_conform_to_schema_rejects_unsafe_casts_and_missing_columns(spark):
    versions_df = table(spark, "adjudications", [version("C1")])
    invalid_df = versions_df.withColumn(AMOUNT, col(AMOUNT).cast("double")).drop(
        "member_id"
    )
    with pytest.raises(
        SchemaMismatchError,
        match=r"member_id .* missing; .* decimal\(18,4\) but is double",
    ):
        conform_to_schema(invalid_df, ADJUDICATIONS, "adjudications")
    excess_scale_df = table(spark, "payments", []).withColumn(
        AMOUNT, col(AMOUNT).cast("decimal(18,6)")
    )
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(excess_scale_df, PAYMENTS, "payments")


def test_conform_to_schema_casts_compatible_types_and_drops_extra_columns(spark):
    column_overrides = {
        AMOUNT: col(AMOUNT).cast("decimal(9,2)"),
        "adjudicated_at": lit("2024-03-10 08:00:00.000001+01:00").cast("timestamp"),
        "extra": lit(1),
    }
    versions_df = table(spark, "adjudications", [version("C1")])
    conformed_df = conform_to_schema(
        versions_df.withColumns(column_overrides), ADJUDICATIONS, "adjudications"
    )
    assert conformed_df.schema.simpleString() == ADJUDICATIONS.simpleString()
    assert values(conformed_df, "adjudicated_at") == ["2024-03-10 07:00:00.000001"]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_tables_round_trip_in_each_file_format(spark, tmp_path, file_format):
    source_df = table(
        spark,
        "adjudications",
        [version("007", "12345678901234.5678"), version('a,"b"\né', None, None)],
    )
    source_df.write.format(file_format).option("header", True).save(
        str(tmp_path / f"adjudications.{file_format}")
    )
    loaded_df = Inputs.from_folder(spark, str(tmp_path), file_format).adjudications
    assert values(loaded_df, *loaded_df.columns) == values(
        source_df, *source_df.columns
    )


def test_reads_tables_from_catalog(spark):
    table(spark, "adjudications", [version("C1")]).createOrReplaceGlobalTempView(
        "adjudications"
    )
    assert values(
        Inputs.from_catalog(spark, "global_temp").adjudications, "claim_id"
    ) == ["C1"]


def test_invalid_responses_are_quarantined_once_and_valid_ones_ingested(spark, store):
    mixed_body = '{"settled_claims": [{"claim_id": "C1", "settlement_date": "soon"}, 7, null, {}, {"claim_id": " c2"}]}'
    files = [
        confirmation_file(1, mixed_body),
        confirmation_file(1, mixed_body),
        confirmation_file(2, '{"settled_claims": [{"claim_id": "C3"}]'),
        confirmation_file(3, '{"settled_claims": [{"claim_id": "C4"}]} and more'),
        confirmation_file(4, None),
        confirmation_file(5, [("C5", None)], day="2024-02-30"),
        confirmation_file(
            6, '{"settled_claims": "none", "rejected_claims": [{"claim_id": "C6"}]}'
        ),
        rejection_file(7, [("C7", None)]),
    ]
    for _ in range(2):
        ingested_df = ingest_responses(store, table(spark, "response_files", files))
    assert values(
        ingested_df,
        "file_id",
        "position",
        "claim_id",
        "settlement_date",
        "rejection_code",
    ) == [
        (1, 0, "C1", None, None),
        (1, 4, " c2", None, None),
        (7, 0, "C7", None, "UNKNOWN"),
    ]
    assert values(
        store.quarantined_responses.read(), "file_id", "position", "reason"
    ) == [
        *((1, position, "MISSING_CLAIM_ID") for position in (1, 2, 3)),
        (2, None, "MALFORMED_JSON"),
        (3, None, "MALFORMED_JSON"),
        (4, None, "EMPTY_BODY"),
        (5, None, "UNDATED_KEY"),
    ]


def test_reads_responses_from_folder_and_treats_missing_folder_as_empty(
    spark, tmp_path
):
    write_response_file(tmp_path, confirmation_file(1, [("Cé", "2024-01-17")]))
    write_response_file(tmp_path, rejection_file(2, [("C2", "REJ-77")]))
    df = responses.filter_files_by_batch(
        responses.read_response_folder(spark, str(tmp_path)), DAY
    )
    assert values(
        responses.read_responses(df),
        "claim_id",
        "batch_date",
        "settlement_date",
        "rejection_code",
    ) == [
        ("C2", "2024-01-15", None, "REJ-77"),
        ("Cé", "2024-01-15", "2024-01-17", None),
    ]
    assert responses.read_responses(
        responses.read_response_folder(spark, str(tmp_path / "absent"))
    ).isEmpty()


def test_ledger_load_preserves_precision_and_quarantines_invalid_pages(spark, store):
    body = """{"items": [{"accountingDate": "2024-01-15", "enteredDebit": 123456789012345678.123456},
        {"enteredDebit": "-0.000001", "enteredCredit": 1e2, "description": "\\"\\u00e9\\"\\n"},
        {"enteredDebit": "1,000", "enteredCredit": true, "accountingDate": "15/01/2024"}]}"""
    pages = [
        page(1, body),
        page(1, body),
        page(2, '{"status": 429}'),
        page(3, body[:-9]),
        page(4, []),
    ]
    load_gl_entries(store, table(spark, "gl_pages", pages), datetime(2024, 2, 1))
    entries_df = store.gl_entries.read()
    assert values(
        entries_df,
        "position",
        "accounting_date",
        "description",
        "entered_debit",
        "entered_credit",
    ) == [
        (0, "2024-01-15", None, "123456789012345678.123456", "0"),
        (1, None, '"é"\n', "-0.000001", "100"),
        (2, None, None, "0", "0"),
    ]
    assert values(store.quarantined_pages.read(), "page_id", "reason") == [
        (2, "ERROR_PAGE"),
        (3, "MALFORMED_JSON"),
    ]


@pytest.mark.parametrize(
    ("kind", "array", "field"),
    [
        ("confirmations", "settled_claims", "claim_id"),
        ("rejections", "rejected_claims", "claim_id"),
        ("pages", "items", "description"),
    ],
)
def test_accepts_duplicate_json_keys_and_quarantines_trailing_data_and_empty_files(
    spark, tmp_path, kind, array, field
):
    valid_json = f'{{"{array}": [{{"{field}": "first", "memo": 1, "memo": 2, "{field}": "last"}}]}}'
    suffixes = ["", ',"x":1', '},{"x":1', ',"x"', ',"x"]', "]"]
    folder = tmp_path / "in box" / kind / str(DAY)
    folder.mkdir(parents=True)
    for i, body in enumerate(["", *(valid_json + suffix for suffix in suffixes)]):
        (folder / f"{i}.json").write_text(body)

    new_session = spark.newSession()
    inbox_dir = str(tmp_path / "in box")
    if kind == "pages":
        reader = ledger
        parsed_df = ledger.parse_pages(ledger.read_page_folder(new_session, inbox_dir))
    else:
        reader = responses
        parsed_df = responses.parse_files(
            responses.read_response_folder(new_session, inbox_dir)
        )
    assert values(reader.accepted(parsed_df), field) == ["last"]
    assert values(reader.faults(parsed_df), "reason") == ["EMPTY_BODY"] + 5 * [
        "MALFORMED_JSON"
    ]


def test_reads_ledger_pages_from_folder(spark, tmp_path):
    (tmp_path / "2024-01-15").mkdir()
    for page_no in (1, 2):
        (tmp_path / "2024-01-15" / f"page-{page_no}.json").write_text(
            page(0, [line("C1", "5")])[-1]
        )
    pages_df = ledger.read_page_folder(spark, str(tmp_path))
    assert values(pages_df, "request_date", "page_no") == [
        ("2024-01-15", 1),
        ("2024-01-15", 2),
    ]
    assert values(ledger.read_entries(pages_df), "entered_debit") == ["5", "5"]
