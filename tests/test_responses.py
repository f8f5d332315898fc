"""Tests for applying confirmations and rejections to payments."""

from remitflow.operators.payments import apply_responses
from remitflow.sources.responses import read_responses
from tests.rows import confirmation_file, payment, rejection_file, table, values


def test_latest_response_per_type_applies_and_rejection_takes_precedence(spark):
    payments = [
        *map(
            payment, ["both", "later file", "later position", "no code", "wrong batch"]
        ),
        payment("reversed", status="REVERSED", settled="2024-01-16", reason="REJ-01"),
    ]
    files = [
        confirmation_file(1, [("later file", "2024-01-19")], at="2024-01-18 09:00"),
        confirmation_file(
            2,
            [("later file", "2024-01-17"), ("both", "2024-01-17"), ("reversed", None)],
        ),
        confirmation_file(
            3, [("later position", "2024-01-17"), ("later position", None)]
        ),
        confirmation_file(
            4, [("wrong batch", "2024-01-17"), ("unknown", None)], day="2024-01-16"
        ),
        rejection_file(
            5, [("both", "REJ-77"), ("no code", None)], at="2024-01-15 23:00"
        ),
    ]
    responses_df = read_responses(table(spark, "response_files", files))
    applied_once_df = apply_responses(table(spark, "payments", payments), responses_df)
    for result_df in (applied_once_df, apply_responses(applied_once_df, responses_df)):
        assert values(
            result_df,
            "claim_id",
            "payment_status",
            "settlement_date",
            "rejection_reason",
        ) == [
            ("both", "REJECTED", "2024-01-17", "REJ-77"),
            ("later file", "SETTLED", "2024-01-19", None),
            ("later position", "SETTLED", None, None),
            ("no code", "REJECTED", None, "UNKNOWN"),
            ("reversed", "SETTLED", None, "REJ-01"),
            ("wrong batch", "SUBMITTED", None, None),
        ]
