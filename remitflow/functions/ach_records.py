"""Formatters for the five fixed-width record types of a bank file.

The layout is specific to the payment processor. It resembles the NACHA standard but differs from it: an
entry has 77 characters and the batch control 95. A value that overflows its field widens the line
and is never truncated, since a truncated account or amount would cause an incorrect payment.
"""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, greatest, length, lit, rpad, substring

from remitflow.functions.banking import ACCOUNT_WIDTH, ROUTING_LENGTH
from remitflow.functions.identifiers import compact_date
from remitflow.policy import Originator

RECORD_WIDTH = 94
ENTRY_CENTS_WIDTH = 10
HEADER_LINES = 2

# Record layouts as printf patterns. An entry consists of the payee, amount in cents, trailer and sequence number.
_FILE_HEADER = "101 %-10s%-23s%s00094101"
_BATCH_HEADER = "5220%-16s%-10sCLMPAY%s   1%-8s0000001"
_ENTRY_PAYEE = "622%s%s"
_ENTRY_TRAILER = "CLAIM PAYMENT  %-7s0%.8s"
_ENTRY = "%s%010d%s%07d"
_BATCH_CONTROL = "820000000%06d%012d000000000000%-10s%s0000001"
_FILE_CONTROL = "9000001000001      %08d%012d000000000000"


def _pad(text: Column, width: int) -> Column:
    return rpad(text, greatest(length(text), lit(width)), " ")


def _record(layout: str, *fields: Column | str) -> Column:
    return _pad(format_string(layout, *map(lit, fields)), RECORD_WIDTH)


def _short_date(batch_date: Column) -> Column:
    return substring(compact_date(batch_date), 3, 6)


def file_header(batch_date: Column, originator: Originator) -> Column:
    """Build the file header record (type 1)."""
    return _record(
        _FILE_HEADER,
        originator.company_id,
        originator.company_name,
        _short_date(batch_date),
    )


def batch_header(batch_date: Column, originator: Originator) -> Column:
    """Build the header record (type 5) for the file's only batch."""
    company_id = originator.company_id
    return _record(
        _BATCH_HEADER,
        originator.company_name,
        company_id,
        _short_date(batch_date),
        company_id,
    )


def entry_payee(routing_number: Column, account_number: Column) -> Column:
    """Build the entry prefix that precedes the amount, with the payee's routing and account numbers."""
    return format_string(
        _ENTRY_PAYEE,
        substring(routing_number, 1, ROUTING_LENGTH),
        _pad(account_number, ACCOUNT_WIDTH),
    )


def entry_trailer(originator: Originator) -> str:
    """Return the fixed text between an entry's amount and its sequence number."""
    return _ENTRY_TRAILER % (originator.payer_tag, originator.company_id)


def entry(
    payee: Column, amount_cents: Column, sequence_number: Column, originator: Originator
) -> Column:
    """Build an entry detail record (type 6) for a single transfer to a provider."""
    record = format_string(
        _ENTRY, payee, amount_cents, lit(entry_trailer(originator)), sequence_number
    )
    return _pad(record, RECORD_WIDTH) if originator.uniform_width else record


def batch_control(
    entry_count: Column, total_cents: Column, originator: Originator
) -> Column:
    """Build the batch control record (type 8), which ends the batch with its totals."""
    filler = " " * (38 if originator.uniform_width else 39)
    return _record(
        _BATCH_CONTROL, entry_count, total_cents, originator.company_id, filler
    )


def file_control(entry_count: Column, total_cents: Column) -> Column:
    """Build the file control record (type 9), which ends the file with its totals."""
    return _record(_FILE_CONTROL, entry_count, total_cents)
