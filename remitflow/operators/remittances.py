"""Paginated remittance advice listing the claims in each lump-sum transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    element_at,
    floor,
    sort_array,
    struct,
)

from remitflow.functions.money import total
from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.ordered import with_row_number
from remitflow.schemas import AMOUNT, INT

PAGE_SIZE = 100

_TRANSFER_KEYS = ["payment_batch_date", "provider_npi"]


def build_remittance_pages(
    payments: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one row per page of a transfer, with its `claims` sorted by claim ID. Member IDs are excluded."""

    def get_page_number(line_no: Column) -> Column:
        return (floor((line_no - 1) / page_size) + 1).cast(INT)

    lines = payments.select(*_TRANSFER_KEYS, "claim_id", col(AMOUNT).alias("amount"))
    pages = (
        with_row_number(lines, _TRANSFER_KEYS, ["claim_id"], "line_no")
        .groupBy(*_TRANSFER_KEYS, get_page_number(col("line_no")).alias("page_no"))
        .agg(
            count("*").alias("claim_count"),
            total("amount").alias("page_amount"),
            sort_array(collect_list(struct("claim_id", "amount"))).alias("claims"),
        )
    )
    transfers = lines.groupBy(*_TRANSFER_KEYS).agg(
        get_page_number(count("*")).alias("page_count"),
        total("amount").alias("transfer_amount"),
    )
    return skew_safe_join(pages, transfers, _TRANSFER_KEYS).select(
        *_TRANSFER_KEYS,
        "page_no",
        "page_count",
        "claim_count",
        "page_amount",
        element_at("claims", 1)["claim_id"].alias("first_claim_id"),
        element_at("claims", -1)["claim_id"].alias("last_claim_id"),
        "transfer_amount",
        "claims",
    )
