"""Deduplication and version history for the claim feed, which contains every version of a decision."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from remitflow.operators.keyed import (
    first_per_key,
    latest_per_key,
    latest_row_struct,
    ascending_nulls_last,
)
from remitflow.operators.ordered import with_window_columns
from remitflow.schemas import ADJUDICATIONS, AMOUNT, INT

# Tiebreakers for versions with the same timestamp, sorted ascending.
VERSION_TIEBREAKERS = (
    AMOUNT,
    "provider_npi",
    "member_id",
    "adjudication_decision",
    "network_status",
)


def newest_versions(adjudications: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest row per claim, with `per` as optional additional grouping keys."""
    return latest_per_key(
        adjudications, ["claim_id", *per], "adjudicated_at", VERSION_TIEBREAKERS
    )


def get_latest_decisions(adjudications: DataFrame) -> DataFrame:
    """Return the latest row per claim, with its count of distinct versions."""
    claims = adjudications.distinct().groupBy("claim_id")
    summary = claims.agg(
        latest_row_struct("adjudicated_at", VERSION_TIEBREAKERS).alias("row"),
        count("*").alias("version_count"),
    )
    return summary.select("claim_id", "row.*", "version_count").select(
        *ADJUDICATIONS.names, "version_count"
    )


def build_version_history(adjudications: DataFrame) -> DataFrame:
    """Build each claim's SCD Type 2 history with contiguous validity periods, deduplicating by timestamp."""
    timestamped = adjudications.where(col("adjudicated_at").isNotNull())
    versions = first_per_key(
        timestamped,
        ["claim_id", "adjudicated_at"],
        ascending_nulls_last(VERSION_TIEBREAKERS),
    )
    numbered_versions = with_window_columns(
        versions.drop("member_id", "network_status"),
        ["claim_id"],
        ["adjudicated_at"],
        totals={"version_no": lit(1)},
        previous=[AMOUNT],
        following=["adjudicated_at"],
        sized_by=adjudications,
    )
    return numbered_versions.select(
        "claim_id",
        col("version_no").cast(INT),
        col("adjudicated_at").alias("valid_from"),
        col("following.adjudicated_at").alias("valid_to"),
        col("following").isNull().alias("is_current"),
        "provider_npi",
        "adjudication_decision",
        AMOUNT,
        (col(AMOUNT) - col("previous")[AMOUNT])
        .cast(DecimalType(28, 4))
        .alias("amount_change"),
    )
