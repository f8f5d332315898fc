"""Cluster providers into peer groups by billing behaviour using k-means."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from remitflow.functions.findings import fraction_where
from remitflow.functions.states import is_denied
from remitflow.schemas import AMOUNT
from remitflow.session import materialize

FEATURES = ["mean_log_amount", "oon_share", "denied_share"]

# Floating-point sums depend on summation order, so round to keep results deterministic.
_ROUNDING_DECIMALS = 9
_PROVIDERS_PER_TASK = 20_000


def build_billing_profiles(adjudications: DataFrame, min_rows: int = 20) -> DataFrame:
    """Compute mean log amount, out-of-network rate and denial rate per provider with at least `min_rows` distinct rows."""
    return (
        adjudications.dropna(subset="provider_npi")
        .distinct()
        .groupBy("provider_npi")
        .agg(
            count("*").alias("rows"),
            avg(log1p(F.abs(coalesce(AMOUNT, lit(0))))).alias("mean_log_amount"),
            fraction_where(col("network_status") == "OON").alias("oon_share"),
            fraction_where(is_denied()).alias("denied_share"),
        )
        .where(col("rows") >= min_rows)
        .drop("rows")
    )


def segment(profiles: DataFrame, num_segments: int = 4, num_runs: int = 3) -> DataFrame:
    """Add a `segment` number to `profiles` using the lowest-cost k-means run on standardised features.

    Seeds, partitioning and row order are fixed, so the result is deterministic.
    Segments are numbered in ascending order of mean log amount.
    """
    profiles = materialize(profiles)
    moments = (struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    stats = profiles.agg(count("*").alias("size"), *moments).first()
    if stats.size < 2:
        return profiles.withColumn("segment", lit(0))
    standardised = array_to_vector(
        array(*(_standardise(name, *stats[name]) for name in FEATURES))
    )
    partitioned = profiles.repartition(
        ceil(stats.size / _PROVIDERS_PER_TASK), "provider_npi"
    )
    features_df = materialize(
        partitioned.sortWithinPartitions("provider_npi").withColumn(
            "features", standardised
        )
    )
    runs = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        for seed in range(num_runs)
    )
    model = min(
        runs,
        key=lambda run: round(
            run.summary.trainingCost / stats.size, _ROUNDING_DECIMALS
        ),
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(features_df).select(
        *profiles.columns, get(lit(segment_ids), "prediction").alias("segment")
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    if round(stddev, _ROUNDING_DECIMALS) == 0:
        return lit(0.0)
    return F.round((col(name) - mean) / stddev, _ROUNDING_DECIMALS)
