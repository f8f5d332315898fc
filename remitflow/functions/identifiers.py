"""Batch ids, payment ids and the names of the files exchanged with the payment processor."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    md5,
    replace,
    split,
    substring,
)

from remitflow.schemas import STRING

CONFIRMATIONS = "confirmations"
REJECTIONS = "rejections"


def compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(day.cast(STRING), lit("-"))


def ach_batch_id(batch_date: Column, run_id: Column) -> Column:
    """Build the batch id `ACH_<yyyyMMdd>_<first eight characters of the run id>`."""
    return concat_ws("_", lit("ACH"), compact_date(batch_date), substring(run_id, 1, 8))


def payment_id(claim_id: Column, batch_date: Column) -> Column:
    """Build the surrogate key of a claim payment attempt: the MD5 of `<claim id>-<yyyy-MM-dd>`."""
    return md5(concat(claim_id, lit("-"), batch_date.cast(STRING)))


def bank_file_key(batch_date: Column, payer_tag: str) -> Column:
    """Build the key under which a batch date's bank file is delivered."""
    return format_string(
        "ach/%s/%s_ACH_%s.ach",
        batch_date.cast(STRING),
        lit(payer_tag),
        compact_date(batch_date),
    )


def confirmation_key(batch_date: Column) -> Column:
    """Build the key of the processor's confirmation file for a batch."""
    return _response_key(CONFIRMATIONS, batch_date, "CONFIRM")


def rejection_key(batch_date: Column) -> Column:
    """Build the key of the processor's rejection file for a batch."""
    return _response_key(REJECTIONS, batch_date, "REJECT")


def _response_key(folder: str, batch_date: Column, suffix: str) -> Column:
    return format_string(
        f"{folder}/%s/ACH_%s_{suffix}.json",
        batch_date.cast(STRING),
        compact_date(batch_date),
    )


def named_claim(description: Column) -> Column:
    """Extract the claim id from a ledger line description: the third token when split on single spaces."""
    return get(split(description, " ", 4), 2)
