"""Skew-safe running totals, row numbers and lag/lead values for groups of any size.

A window processes each group in a single task, which fails for a provider with a third of all
payments or for a globally ordered table. Group sizes are therefore checked first, and only small
groups use a plain window. Large groups are range-partitioned by group and sort key into evenly
sized slices. The window runs within each slice, and groups that span slices are combined using a
boundary summary of at most two rows per slice.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from remitflow.session import materialize

# Session config for the maximum group size processed in a single task, and its default.
MAX_GROUP_ROWS_CONF = "spark.remitflow.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
# Maximum number of large groups to handle separately. Above this, all groups are range-partitioned.
MAX_PICKED_GROUPS = 1000

# Expected sample size for a group at the row limit, which estimates its size to within about 10%.
_SAMPLE_ROWS_AT_LIMIT = 100

_SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


def group_limit(df: DataFrame) -> int:
    """Return the session's maximum group size for a single task, assuming narrow rows."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS))
    )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> list[int] | None:
    """Sample `df` and return the key hashes of groups too large for one task, or None if there are too many."""
    limit = group_limit(df)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    sample_counts = (
        df.select(*keys).sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
    )
    large_groups = sample_counts.where(col("count") > limit * fraction).take(
        MAX_PICKED_GROUPS + 1
    )
    return (
        [row[0] for row in large_groups]
        if len(large_groups) <= MAX_PICKED_GROUPS
        else None
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the column `name` with the 1-based row number within each group, in ascending `order`."""
    return with_window_columns(
        df, keys, order, totals={name: lit(1)}, sized_by=sized_by
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window columns partitioned by `keys` in ascending `order`, which must be unique within a group.

    Each entry of `totals` adds a running sum of its non-null expression, including the current row.
    `previous` and `following` each add a struct of that name with the lag or lead values of the listed
    columns, null at group boundaries. With no keys, the whole table is one group.
    `sized_by` is a cheaper table to sample instead of `df`; its groups must be at least as large.
    The size estimate affects only the execution strategy, never the result.
    """
    scan = _OrderedScan(keys, order, totals or {}, previous, following)
    large_key_hashes = (
        find_large_groups(df if sized_by is None else sized_by, keys) if keys else None
    )
    if large_key_hashes is None:
        return scan.in_slices(df)
    if not large_key_hashes:
        return scan.in_windows(df)
    is_large = xxhash64(*keys).isin(large_key_hashes)
    return scan.in_slices(df.where(is_large)).unionByName(
        scan.in_windows(df.where(~is_large))
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    most_rows: float = math.inf,
) -> DataFrame:
    """Add `totals` as in `with_window_columns` for a few potentially large groups, without sampling their sizes.

    The data is range-partitioned unless `most_rows`, the caller's upper bound on the total row count, fits one task.
    """
    scan = _OrderedScan(keys, order, totals, (), ())
    return scan.in_windows(df) if most_rows <= group_limit(df) else scan.in_slices(df)


@dataclass(frozen=True)
class _OrderedScan:
    """The arguments of `with_window_columns` and its two execution strategies."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    totals: Mapping[str, Column]
    previous: Sequence[str]
    following: Sequence[str]

    def in_windows(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self._within(*self.keys))

    def in_slices(self, df: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so materialize once to give every read below the same slices.
        helper_columns = {_SLICE_COLUMN: spark_partition_id(), _GROUP_COLUMN: lit(0)}
        sliced = materialize(
            df.repartitionByRange(*self.keys, *self.order).withColumns(helper_columns)
        )
        if self.keys:
            sliced = sliced.withColumn(_GROUP_COLUMN, struct(*self.keys))
        merged_columns = (
            (
                slice_value + coalesce(name, lit(0))
                if name in self.totals
                else coalesce(slice_value, name)
            ).alias(name)
            for name, slice_value in self._within(_SLICE_COLUMN, *self.keys).items()
        )
        return (
            sliced.repartitionById(
                int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                _SLICE_COLUMN,
            )
            .join(
                broadcast(self._carried_over(sliced)),
                [_SLICE_COLUMN, _GROUP_COLUMN],
                "left",
            )
            .select(*df.columns, *merged_columns)
        )

    def _within(self, *partition_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: F.sum(value).over(running_window)
            for name, value in self.totals.items()
        }
        if self.previous:
            columns["previous"] = lag(struct(*self.previous)).over(window)
        if self.following:
            columns["following"] = lead(struct(*self.following)).over(window)
        return columns

    def _carried_over(self, sliced: DataFrame) -> DataFrame:
        """Compute the offsets and lag/lead values that each slice's first and last group need from other slices.

        Both summaries have at most two rows per slice, so each is coalesced to one partition before being broadcast.
        """
        boundaries = sliced.groupBy(_SLICE_COLUMN).agg(
            array(F.min(_GROUP_COLUMN), F.max(_GROUP_COLUMN)).alias("_ends")
        )
        boundaries = boundaries.coalesce(1).select(
            _SLICE_COLUMN, explode("_ends").alias(_GROUP_COLUMN)
        )
        boundary_groups = sliced.join(
            broadcast(boundaries), [_SLICE_COLUMN, _GROUP_COLUMN], "left_semi"
        ).groupBy(_SLICE_COLUMN, _GROUP_COLUMN)

        group_window = Window.partitionBy(_GROUP_COLUMN).orderBy(_SLICE_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        sort_key = struct(*self.order)
        aggregates = [F.sum(value).alias(name) for name, value in self.totals.items()]
        carryover_columns = {
            name: F.sum(name).over(preceding_window) for name in self.totals
        }
        if self.previous:
            aggregates.append(
                max_by(struct(*self.previous), sort_key).alias("previous")
            )
            carryover_columns["previous"] = lag("previous").over(group_window)
        if self.following:
            aggregates.append(
                min_by(struct(*self.following), sort_key).alias("following")
            )
            carryover_columns["following"] = lead("following").over(group_window)
        return (
            boundary_groups.agg(*aggregates).coalesce(1).withColumns(carryover_columns)
        )
