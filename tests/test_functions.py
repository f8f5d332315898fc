"""Edge-case tests for column expressions."""

import hashlib
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from remitflow.functions import banking, dates, identifiers, money


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = (
        spark.range(1)
        .select(explode(lit(inputs)).alias("text"))
        .select(col("text").cast(data_type).alias("value"))
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_half_even_rounds_ties_to_even_cent_without_double_rounding(spark):
    amounts = ["2.675", "2.665", "1.005", "1.015", "-0.125", "1.00501", None]
    rounded = evaluate(spark, money.round_half_even, amounts, "decimal(18,6)")
    assert list(map(str, rounded)) == [
        "2.68",
        "2.66",
        "1.00",
        "1.02",
        "-0.12",
        "1.01",
        "None",
    ]


def test_half_up_rounds_away_from_zero(spark):
    rounded = evaluate(spark, money.round_half_up, ["2.665", "-0.125"], "decimal(18,4)")
    assert rounded == [Decimal("2.67"), Decimal("-0.13")]


def test_to_cents_truncates_toward_zero(spark):
    assert evaluate(spark, money.to_cents, ["1.999", "-1.999"], "decimal(18,4)") == [
        199,
        -199,
    ]


def test_dollar_text_groups_thousands_and_preserves_precision(spark):
    formatted = evaluate(
        spark,
        money.dollar_text,
        ["12345.605", "1234567890123456789.015"],
        "decimal(35,6)",
    )
    assert formatted == ["$12,345.60", "$1,234,567,890,123,456,789.02"]


@pytest.mark.parametrize("start", [date(1969, 12, 20), date(2024, 2, 20)])
def test_business_day_arithmetic_matches_numpy(spark, start):
    days = dates.calendar_days(start, start + timedelta(days=20))
    next_days = np.array(days, dtype="datetime64[D]") + 1
    day_counts = evaluate(
        spark, lambda day: dates.business_days_between(day, lit(days[-1])), days, "date"
    )
    assert day_counts == np.busday_count(next_days, next_days[-1]).tolist()
    offset_dates = evaluate(
        spark, lambda day: dates.add_business_days(day, 2), days, "date"
    )
    assert offset_dates == np.busday_offset(days, 2, roll="backward").tolist()


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        "2024-01-05\n",
        " 2024-01-05",
        "2024-01-05T09",
        "0000-01-01",
    ]
    assert (
        evaluate(spark, dates.parse_iso_date, ["2024-02-29", *invalid])
        == [date(2024, 2, 29)] + [None] * 7
    )


@pytest.mark.parametrize(
    ("clock", "passed"),
    [
        (datetime(2024, 1, 15, 21, 59, 59), False),
        (datetime(2024, 1, 15, 22), True),
        (datetime(2024, 7, 1, 21), True),
        (datetime(2024, 1, 16, 5), False),
        (datetime(2024, 1, 15, 17, tzinfo=timezone(timedelta(hours=-5))), True),
    ],
)
def test_cutoff_uses_bank_local_time(clock, passed):
    assert dates.cutoff_has_passed(clock) is passed


def test_bank_detail_validators_are_strict_and_never_return_null(spark):
    # Synthetic routing numbers: valid, wrong check digit, trailing space, newline, non-ASCII digits, empty and null.
    routing_numbers = [
        "012345672",
        "012345678",
        "012345672 ",
        "012345672\n",
        "٠١٢٣٤٥٦٧٢",
        "",
        None,
    ]
    assert (
        evaluate(spark, banking.is_valid_routing, routing_numbers)
        == [True] + [False] * 6
    )
    account_numbers = ["A-1", "1" * 17, "1" * 18, "1 2", "é", "", None]
    assert (
        evaluate(spark, banking.is_valid_account, account_numbers)
        == [True, True] + [False] * 5
    )
    assert (
        evaluate(
            spark, banking.is_valid_npi, ["0123456789", "0123456789\n", "123", None]
        )
        == [True] + [False] * 3
    )


def test_identifiers(spark):
    day = lit(date(2024, 1, 15))
    assert evaluate(
        spark,
        lambda run_id: identifiers.ach_batch_id(day, run_id),
        ["scheduled__2024-01-15", "x"],
    ) == [
        "ACH_20240115_schedule",
        "ACH_20240115_x",
    ]
    expected_id = hashlib.md5("Cé-2024-01-15".encode()).hexdigest()
    assert evaluate(
        spark, lambda claim_id: identifiers.payment_id(claim_id, day), ["Cé"]
    ) == [expected_id]


def test_extracts_claim_id_from_third_description_token(spark):
    descriptions = [
        "CLAIM PAYMENT C1",
        "CLAIM PAYMENT C1 see note",
        "CLAIM PAYMENT  C1",
        "CLAIM PAYMENT",
    ]
    assert evaluate(spark, identifiers.named_claim, descriptions) == [
        "C1",
        "C1",
        "",
        None,
    ]
