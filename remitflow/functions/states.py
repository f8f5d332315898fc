"""Predicates on claim decisions and payment statuses. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from remitflow import policy


def is_payable(decision_col: str = "adjudication_decision") -> Column:
    """Check whether a decision entitles the provider to payment; false for a null decision."""
    return col(decision_col).isNotNull() & col(decision_col).isin(
        *policy.PAYABLE_DECISIONS
    )


def is_denied() -> Column:
    """Check whether a claim was denied."""
    return col("adjudication_decision") == "DENIED"


def has_status(*statuses: str) -> Column:
    """Check whether a payment has one of the given statuses."""
    return col("payment_status").isin(*statuses)


def is_live() -> Column:
    """Check whether a payment is active (in transit or settled)."""
    return has_status(*policy.ACTIVE_STATUSES)


def is_returned() -> Column:
    """Check whether a payment was returned."""
    return has_status(*policy.RETURNED_STATUSES)
