"""Exact arithmetic on dollar amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    when,
)
from pyspark.sql.types import DecimalType

from remitflow.schemas import DOLLAR_TOTAL, DOLLARS, LEDGER_TOTAL, LONG


def round_half_even(amount: Column | str) -> Column:
    """Round a decimal to cents using half-even (banker's) rounding, as the ledger does."""
    return bround(amount, 2).cast(DOLLARS)


def round_half_up(amount: Column | str) -> Column:
    """Round a decimal to cents with ties away from zero, the usual cause of one-cent variances."""
    return F.round(amount, 2).cast(DOLLARS)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents, truncating toward zero."""
    return (amount * 100).cast(LONG)


def from_cents(cents: Column, kind: DecimalType = DOLLAR_TOTAL) -> Column:
    """Convert integer cents to an exact decimal dollar amount."""
    return (cents * Decimal("0.01")).cast(kind)


def dollar_text(amount: Column | str) -> Column:
    """Format an amount as a currency string, such as `$12,345.60`."""
    return concat(lit("$"), format_number(bround(amount, 2), 2))


def total(
    amount: Column | str,
    condition: Column | None = None,
    kind: DecimalType = DOLLAR_TOTAL,
) -> Column:
    """Sum `amount` over the rows that match `condition`, returning 0 if there are none."""
    if condition is not None:
        amount = when(condition, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0)).cast(kind)


def ledger_total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` like `total`, at the ledger's scale of six decimal places."""
    return total(amount, condition, LEDGER_TOTAL)


def coalesce_to_zero(*column_names: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that replaces the nulls left by an outer join with 0."""
    return {name: coalesce(name, lit(0)) for name in column_names}
