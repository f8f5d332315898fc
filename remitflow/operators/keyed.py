"""Skew-tolerant helpers for joining, filtering and deduplicating by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc_nulls_last,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from remitflow.errors import DuplicateKeyError
from remitflow.schemas import UTC_TIMESTAMP

# Session config key and default for the maximum number of 64-bit keys to broadcast.
BROADCAST_LIMIT_SETTING = "spark.remitflow.maxBroadcastKeys"
DEFAULT_BROADCAST_LIMIT = 5_000_000
# Maximum size of the bitmap filter, in 64-bit words.
_SIEVE_WORDS = 1 << 19


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union by key replaces several aggregations and full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup_df` with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions
    across tasks. It skips this skew join optimisation when an adjacent aggregation reuses the join's
    partitioning, which is typical for a plain equi-join. Null-safe equality partitions on derived
    expressions that no aggregation shares, so the optimisation still applies.
    Consecutive lookups on the same keys would share partitioning again; join the lookup tables first instead.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def can_broadcast(keys: DataFrame) -> bool:
    """Count a DataFrame of 64-bit keys and return whether it is within the broadcast limit."""
    return keys.count() <= int(
        keys.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def prefilter_by_keys(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter `rows` ahead of a join with `filter_df`, if its key hashes are small enough to broadcast.

    This lets a large history table be scanned without shuffling all of it. Unmatched rows may remain.
    """
    hashes = filter_df.select(xxhash64(*keys).alias("_wanted"))
    if not can_broadcast(hashes):
        return rows
    return rows.join(broadcast(hashes), xxhash64(*keys) == col("_wanted"), "left_semi")


def prefilter_by_bitmap(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter like `prefilter_by_keys`, but broadcast a bounded bitmap of key hashes so `filter_df` can be any size.

    There are no false negatives. The false positive rate is about 3% at one million keys and 25% at ten million.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bitmap = filter_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate potentially wide rows on a 64-bit `key`, assuming rows with the same key are identical.

    Duplicates are detected from the key column alone, and only their rows are shuffled unless there are too many
    keys to broadcast. Input with too few partitions to use every core is fully shuffled, which increases parallelism.
    """
    needs_shuffle = (
        rows.isStreaming
        or rows.rdd.getNumPartitions()
        < rows.sparkSession.sparkContext.defaultParallelism
    )
    if needs_shuffle or not can_broadcast(
        duplicate_keys := repeated_keys(rows, key).select(key)
    ):
        return rows.dropDuplicates([key])
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates([key]))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`. Each task keeps only its top row per key before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the standard tie-breaking order: ascending by each column, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], time_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `time_col`, treating nulls as oldest, then by ascending `tiebreakers`."""
    return first_per_key(
        rows, keys, [desc_nulls_last(time_col), *ascending_nulls_last(tiebreakers)]
    )


def latest_row_struct(time_col: str, tiebreakers: Sequence[str]) -> Column:
    """Aggregate to a struct of `time_col` and `tiebreakers` from the row that `latest_per_key` would select.

    Use this alongside other aggregates on the same key to compute them all in one shuffle.
    """
    age = lit("1970-01-01").cast(UTC_TIMESTAMP) - col(time_col).cast(UTC_TIMESTAMP)
    sort_keys = {"_age": age, **{name: col(name) for name in tiebreakers}}
    # Structs compare with nulls first, so prefix each value with an is-null flag to sort nulls last.
    fields = []
    for name, value in sort_keys.items():
        fields += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    return F.min(struct(*fields, time_col)).dropFields(
        "_age", *(f"no_{name}" for name in sort_keys)
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of `key` with their `count`."""
    return rows.groupBy(key).count().where(col("count") > 1)


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise `DuplicateKeyError` if `key` is not unique. Full key values are shuffled only if duplicate hashes exist."""
    if repeated_keys(rows.select(xxhash64(key).alias("hash")), "hash").count() == 0:
        return
    duplicates = (
        repeated_keys(rows, key)
        .agg(count("*").alias("keys"), F.min(key).alias("example"))
        .first()
    )
    if duplicates["keys"]:
        raise DuplicateKeyError(
            f"{duplicates['keys']} values of {key} occur more than once, such as {duplicates['example']!r}"
        )
