"""Audit sampling of payments. Both methods are deterministic regardless of row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    lit,
    shiftright,
    when,
    xxhash64,
)

from remitflow.functions.money import from_cents, to_cents
from remitflow.operators.keyed import skew_safe_join
from remitflow.operators.ordered import with_row_number, with_window_columns
from remitflow.schemas import AMOUNT
from remitflow.session import materialize

_STRATUM_COLUMNS = ["payment_batch_date", "payment_status"]
_BUCKET_BITS = 10


def monetary_unit_sample(
    payments: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Select the payments at which the running total of positive amounts reaches a selection point.

    Selection points fall at `start` and every `interval` after it, both truncated to whole cents, so each
    dollar has the same selection probability.
    """
    start_cents = int(start * 100)
    interval_cents = int(interval * 100)

    def count_points_up_to(cents: Column) -> Column:
        return when(cents < start_cents, 0).otherwise(
            call_function("div", cents - start_cents, lit(interval_cents)) + 1
        )

    positive_payments = payments.where(col(AMOUNT) > 0).select(
        "claim_id", "payment_batch_date", "provider_npi", AMOUNT
    )
    cents = col("cents")
    cumulative_cents = col("end")
    with_cents = positive_payments.withColumn("cents", to_cents(col(AMOUNT)))
    with_running_total = with_window_columns(
        with_cents, [], ["payment_batch_date", "claim_id"], totals={"end": cents}
    )
    hits = count_points_up_to(cumulative_cents) - count_points_up_to(
        cumulative_cents - cents
    )
    selected = with_running_total.where(hits > 0)
    return selected.select(
        *positive_payments.columns,
        from_cents(cumulative_cents).alias("running_total"),
        hits.alias("hits")
    )


def stratified_sample(payments: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Sample exactly one in `one_in` payments, rounded up, for each batch date and status.

    Payments with the lowest seeded hashes are selected. Each stratum is bucketed by the leading bits
    of the hash. Counting rows per bucket first identifies the few buckets that can contain sampled
    rows, so only those are ranked.
    """
    sample_hash = xxhash64(lit(seed), "claim_id")
    hashed_payments = payments.select(
        "claim_id",
        *_STRATUM_COLUMNS,
        AMOUNT,
        sample_hash.alias("ticket"),
        shiftright(sample_hash, 64 - _BUCKET_BITS).alias("lot")
    )
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    candidate_buckets = (
        hashed_payments.groupBy(*_STRATUM_COLUMNS, "lot")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "ahead": F.sum("count").over(stratum_window.orderBy("lot"))
                - col("count"),
            }
        )
        .withColumn("sample_size", ceil(col("stratum_size") / one_in))
        .where(col("ahead") < col("sample_size"))
    )
    candidates = materialize(
        skew_safe_join(
            hashed_payments, candidate_buckets, [*_STRATUM_COLUMNS, "lot"], "inner"
        )
    )
    return (
        with_row_number(candidates, _STRATUM_COLUMNS, ["ticket", "claim_id"], "place")
        .where(col("place") <= col("sample_size"))
        .select("claim_id", *_STRATUM_COLUMNS, AMOUNT, "stratum_size", "sample_size")
    )
