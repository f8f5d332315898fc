"""Validation of provider ids and bank details. Each check returns false, never null, for a null input."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, substring, trim

ROUTING_LENGTH = 9
ACCOUNT_WIDTH = 17

# Weights of the nine digits in a routing number's checksum.
_ROUTING_WEIGHTS = (3, 7, 1, 3, 7, 1, 3, 7, 1)


def _matches_fully(text: Column, pattern: str) -> Column:
    return coalesce(text.rlike(rf"\A{pattern}\z"), lit(False))


def is_valid_npi(npi: Column) -> Column:
    """Check that an NPI is exactly ten ASCII digits."""
    return _matches_fully(npi, "[0-9]{10}")


def is_valid_routing(routing: Column) -> Column:
    """Check that a routing number is exactly nine ASCII digits whose weighted sum is divisible by ten."""
    checksum = sum(
        substring(routing, position, 1).try_cast("int") * weight
        for position, weight in enumerate(_ROUTING_WEIGHTS, start=1)
    )
    return _matches_fully(routing, f"[0-9]{{{ROUTING_LENGTH}}}") & (checksum % 10 == 0)


def has_valid_account_characters(account: Column) -> Column:
    """Check that an account number is non-empty and contains only ASCII letters, digits and hyphens."""
    return _matches_fully(account, "[A-Za-z0-9-]+")


def is_valid_account(account: Column) -> Column:
    """Check that an account number has only valid characters and fits its field in the bank file."""
    return has_valid_account_characters(account) & (length(account) <= ACCOUNT_WIDTH)


def institution_id(routing: Column) -> Column:
    """Extract the bank identifier: the first eight characters of the trimmed routing number (no check digit)."""
    return substring(trim(routing), 1, ROUTING_LENGTH - 1)
