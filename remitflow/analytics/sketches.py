"""Approximate aggregations using bounded-size, mergeable sketches where exact results would need a full shuffle."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from remitflow.functions.dates import month_start
from remitflow.operators.selection import adjudication_date, filter_payable
from remitflow.schemas import AMOUNT, LONG, UNROUNDED_AMOUNT

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error of about 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8192
# Tracking this many items bounds the frequency error to about 0.02 percent of all rows.
_TRACKED_ITEMS = 10_000
# With few groups, large sketches are merged in two stages so that no task receives a sketch from every scan task.
_MERGE_BUCKETS = 512


def _distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def estimate_members_per_provider(adjudications: DataFrame) -> DataFrame:
    """Estimate the number of distinct members each provider billed for per month."""
    member_estimate = hll_sketch_estimate(_distinct_sketch("member_id"))
    return (
        adjudications.dropna(subset=["provider_npi", "member_id", "adjudicated_at"])
        .groupBy("provider_npi", month_start(adjudication_date()).alias("month"))
        .agg(count("*").alias("row_count"), member_estimate.alias("member_estimate"))
    )


def daily_summaries(payments: DataFrame) -> DataFrame:
    """Return the payment count and member and provider HLL sketches per batch date, without raw IDs."""
    return payments.groupBy("payment_batch_date").agg(
        count("*").alias("payment_count"),
        _distinct_sketch("member_id").alias("members"),
        _distinct_sketch("provider_npi").alias("providers"),
    )


def compute_rolling_estimates(summaries: DataFrame, window_days: int = 28) -> DataFrame:
    """Count payments and estimate distinct members and providers over a rolling window ending on each summary date."""
    return (
        summaries.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add("payment_batch_date", "age").alias("payment_batch_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("payment_count").alias("payment_count"),
            hll_sketch_estimate(hll_union_agg("members")).alias("member_estimate"),
            hll_sketch_estimate(hll_union_agg("providers")).alias("provider_estimate"),
        )
        .where(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_amount_quantiles(adjudications: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of payable amounts per month and network.

    Amounts are sketched as integer ten-thousandths, so each result exactly matches an input amount.
    """
    scale_factor = 10**UNROUNDED_AMOUNT.scale
    payable = filter_payable(adjudications).dropna(subset=[AMOUNT, "adjudicated_at"])
    scaled_amount = (col(AMOUNT) * scale_factor).cast(LONG)
    sketches = (
        _with_merge_bucket(payable)
        .groupBy(
            month_start(adjudication_date()).alias("month"), "network_status", "lane"
        )
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("month", "network_status")
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{percentile}": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        ).cast("decimal(18,0)")
        / scale_factor
        for percentile in (50, 90, 99)
    }
    return sketches.withColumns(
        {name: value.cast(UNROUNDED_AMOUNT) for name, value in quantiles.items()}
    ).drop("sketch")


def find_heavy_hitter_providers(
    adjudications: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return providers estimated to make up at least `min_share` of the claim feed, without shuffling by provider."""
    max_items_tracked = lit(_TRACKED_ITEMS)
    top_k = lit(2 * ceil(1 / min_share))
    sketch = call_function("approx_top_k_accumulate", "provider_npi", max_items_tracked)
    top_providers = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        _with_merge_bucket(adjudications.dropna(subset="provider_npi"))
        .groupBy("lane")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        # An ungrouped merge fails on empty partitions; grouping by a constant key skips them.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
        )
        .select(
            inline(top_providers).alias("provider_npi", "row_estimate"), "total_rows"
        )
        .where(col("row_estimate") >= col("total_rows") * min_share)
    )
