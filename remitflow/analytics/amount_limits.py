"""Estimate each provider's normal payment range by iterative sigma clipping of high outliers.

The per-provider state between iterations is a count, a sum, a sum of squares and a cutoff, computed from
integer cents. Integer arithmetic makes the comparison exact, so an amount equal to the limit is retained.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType

from remitflow.functions.money import from_cents, to_cents
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.schemas import AMOUNT, DOLLARS, INT, LONG
from remitflow.session import materialize, iterate_with_checkpoints

_INTEGER_DECIMAL = DecimalType(38, 0)


def compute_normal_ranges(
    payments: DataFrame,
    min_payments: int = 20,
    num_stddevs: int = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Summarize positive amounts per provider after removing outliers above the mean plus `num_stddevs` standard deviations."""
    positive_payments = payments.where(col(AMOUNT) > 0)
    amount_counts = materialize(
        positive_payments.groupBy(
            "provider_npi", to_cents(col(AMOUNT)).alias("cents")
        ).count()
    )
    stats = materialize(
        amount_counts.groupBy("provider_npi")
        .agg(
            *(F.sum(term).alias(name) for name, term in _moment_terms().items()),
            F.max("cents").alias("cutoff")
        )
        .withColumns({"payment_count": col("kept_count"), "rounds": lit(0)})
        .where(col("payment_count") >= min_payments)
    )
    stats = iterate_with_checkpoints(
        _sigma_clipping_pass(
            union_by_name(amount_counts, stats.select("provider_npi")), num_stddevs
        ),
        stats,
        max_iterations,
    )

    max_inlier = F.max(when(col("cents") <= col("cutoff"), col("cents")))
    maxima = (
        skew_safe_join(amount_counts, stats, ["provider_npi"])
        .groupBy("provider_npi")
        .agg(max_inlier.alias("largest"))
    )
    return stats.join(maxima, "provider_npi").select(
        "provider_npi",
        "payment_count",
        "kept_count",
        "rounds",
        (col("sum").cast("double") / col("kept_count") / 100).alias("kept_mean"),
        from_cents(col("largest"), DOLLARS).alias("kept_max"),
        (_upper_limit(num_stddevs) / 100).alias("upper_limit"),
    )


def _moment_terms() -> dict[str, Column]:
    cents = col("cents").cast(_INTEGER_DECIMAL)
    frequency = col("count")
    return {
        "kept_count": frequency,
        "sum": cents * frequency,
        "sum_of_squares": cents * cents * frequency,
    }


def _sigma_clipping_pass(
    amount_counts: DataFrame, num_stddevs: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a step function that lowers each provider's cutoff and subtracts the new outliers from its statistics.

    `amount_counts` includes one null placeholder row per provider so that providers with no outliers are not dropped.
    """
    cents = col("cents")
    new_cutoff = least(_cutoff_cents(num_stddevs), "cutoff").alias("lowered")
    is_placeholder_or_outlier = cents.isNull() | (
        (cents > col("lowered")) & (cents <= col("cutoff"))
    )
    agg_exprs = [
        *(
            (first(name) - coalesce(F.sum(term), lit(0))).alias(name)
            for name, term in _moment_terms().items()
        ),
        (first("rounds") + (count(cents) > 0).cast(INT)).alias("rounds"),
        first("lowered").alias("cutoff"),
    ]

    def clip_outliers(stats: DataFrame) -> DataFrame:
        outliers = skew_safe_join(
            amount_counts, stats.select("*", new_cutoff), ["provider_npi"]
        ).where(is_placeholder_or_outlier)
        return outliers.groupBy("provider_npi", "payment_count").agg(*agg_exprs)

    return clip_outliers


def _scaled_variance() -> Column:
    """Return the exact variance multiplied by the squared count, or null if it overflows 38 digits."""
    return try_multiply("kept_count", "sum_of_squares") - try_multiply("sum", "sum")


def _upper_limit(num_stddevs: int) -> Column:
    """Return the mean plus `num_stddevs` standard deviations, in cents, as a double."""
    approx_scaled_variance = col("kept_count") * col("sum_of_squares").cast(
        "double"
    ) - F.pow("sum", 2)
    scaled_variance = coalesce(
        _scaled_variance().cast("double"), greatest(approx_scaled_variance, lit(0.0))
    )
    return (col("sum").cast("double") + num_stddevs * sqrt(scaled_variance)) / col(
        "kept_count"
    )


def _cutoff_cents(num_stddevs: int) -> Column:
    """Floor the upper limit to integer cents: round to the nearest cent, then subtract one if that exceeds the limit."""
    rounded_limit = rint(_upper_limit(num_stddevs)).cast(LONG)
    scaled_deviation = rounded_limit.cast(_INTEGER_DECIMAL) * col("kept_count") - col(
        "sum"
    )
    exceeds_limit = (scaled_deviation > 0) & (
        try_multiply(scaled_deviation, scaled_deviation)
        > try_multiply(_scaled_variance(), lit(num_stddevs**2))
    )
    return rounded_limit - coalesce(
        exceeds_limit, rounded_limit > _upper_limit(num_stddevs)
    ).cast(LONG)
