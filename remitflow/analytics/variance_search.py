"""Propose the payments and ledger lines that explain a variance.

A subset-sum search is exponential and mostly finds coincidental matches. Instead, matching entries
are netted out first, leaving open items that sum exactly to the variance. These are then pruned.
If one or two items explain the variance, all others are dropped at once. Otherwise, negligible
items and offsetting pairs are removed until none can be, regardless of the proposal's size.
"""

import math
from decimal import Decimal
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    nullif,
    signum,
    struct,
    when,
)

from remitflow.analytics.ledger_matching import join_one_to_one
from remitflow.functions.findings import first_matching_check
from remitflow.functions.identifiers import named_claim
from remitflow.functions.money import ledger_total, total
from remitflow.functions.states import is_live, is_returned
from remitflow.operators.keyed import first_per_key, skew_safe_join, union_by_name
from remitflow.operators.ordered import (
    group_limit,
    with_row_number,
    with_window_columns,
)
from remitflow.operators.reconciliation import PROVIDER_DAY_KEYS
from remitflow.policy import DEFAULT_VARIANCE_THRESHOLDS
from remitflow.schemas import AMOUNT, LEDGER_VARIANCE
from remitflow.session import new_temp_path, materialize, stored

_ADJUSTMENT = "ADJ"
_IDENTITY = ["claim_id", "line"]


def find_open_items(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the open items left after netting live payments against claim payment lines.

    `amount` is an item's signed contribution to ledger minus payments for its date and provider. Lines
    are netted against the payment they reference; a line with no claim reference offsets one unposted
    payment of the same amount. `line` is the item's last ledger line, or null if it has none.
    """
    payment_entries = payments.where(is_live()).select(
        col("payment_batch_date").alias("payment_date"),
        "provider_npi",
        "claim_id",
        (-col(AMOUNT)).alias("amount"),
    )
    line_key = struct("page_id", "position")
    claim_id = named_claim(col("description"))
    ledger_entries = lines.where(col("entered_debit") != 0).select(
        col("accounting_date").alias("payment_date"),
        "provider_npi",
        claim_id.alias("claim_id"),
        col("entered_debit").alias("amount"),
        line_key.alias("line"),
        when(claim_id.isNull() | (claim_id == _ADJUSTMENT), line_key).alias(
            "lone_line"
        ),
    )
    netted = materialize(
        union_by_name(payment_entries, ledger_entries)
        .groupBy(*PROVIDER_DAY_KEYS, "claim_id", "lone_line")
        .agg(
            ledger_total("amount").alias("amount"),
            F.max("line").alias("line"),
            count("line").alias("line_count"),
        )
        .where(col("amount") != 0)
        .drop("lone_line")
    )
    is_unposted = col("line").isNull()
    is_anonymous = col("claim_id").isNull()
    unposted = netted.where(is_unposted).select(
        *PROVIDER_DAY_KEYS, (-col("amount")).alias("debit"), "claim_id"
    )
    anonymous = netted.where(is_anonymous).select(
        *PROVIDER_DAY_KEYS, col("amount").alias("debit"), "line", "line_count"
    )
    unmatched = join_one_to_one(
        unposted, anonymous, [*PROVIDER_DAY_KEYS, "debit"], _IDENTITY
    ).where(is_unposted | is_anonymous)
    unmatched = unmatched.withColumn(
        "amount", when(is_unposted, -col("debit")).otherwise(col("debit"))
    )
    return netted.where(~is_unposted & ~is_anonymous).unionByName(
        unmatched.drop("debit")
    )


def propose_explanations(
    payments: DataFrame,
    lines: DataFrame,
    tolerance: Decimal = DEFAULT_VARIANCE_THRESHOLDS.review,
) -> DataFrame:
    """Return one row per proposed item for each date and provider whose `gap` exceeds the tolerance.

    `method` records how the items were found, `item_kind` classifies each discrepancy, and `remainder`
    is the unexplained part of the gap, which never exceeds the tolerance.
    """
    items = materialize(find_open_items(payments, lines))
    gaps = items.groupBy(*PROVIDER_DAY_KEYS).agg(
        total("amount", kind=LEDGER_VARIANCE).alias("gap"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
    )
    candidates = skew_safe_join(
        items, gaps.where(F.abs("gap") > tolerance), PROVIDER_DAY_KEYS, "inner"
    )
    largest_first = [-F.abs("amount"), "amount", *_IDENTITY]
    ranked = materialize(
        with_row_number(
            candidates, PROVIDER_DAY_KEYS, largest_first, "item_no", sized_by=items
        )
    )

    item_no = col("item_no")
    ranked = materialize(
        skew_safe_join(
            ranked, _find_single_or_pair_matches(ranked, tolerance), PROVIDER_DAY_KEYS
        )
    )
    matched_items = ranked.where(item_no.isin(col("own_no"), col("partner_no")))
    uncancelled_items = _remove_offsetting_items(
        ranked.where(col("method").isNull()), tolerance
    ).withColumn("method", lit("UNCANCELLED"))
    proposed = materialize(union_by_name(matched_items, uncancelled_items))
    proposal_totals = proposed.groupBy(*PROVIDER_DAY_KEYS).agg(
        count("*").alias("item_count"), F.sum("amount").alias("explained")
    )
    return _with_item_kind(
        skew_safe_join(proposed, proposal_totals, PROVIDER_DAY_KEYS), payments
    ).select(
        *PROVIDER_DAY_KEYS,
        "gap",
        "method",
        "item_count",
        (col("gap") - col("explained")).cast(LEDGER_VARIANCE).alias("remainder"),
        "item_kind",
        nullif("claim_id", lit(_ADJUSTMENT)).alias("claim_id"),
        "line.page_id",
        "line.position",
        "amount",
    )


def _find_single_or_pair_matches(ranked: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return the best match's `method`, `own_no` and `partner_no` for each gap explained by one or two items."""
    single_item_columns = {
        "method": lit("SINGLE"),
        "item_count": lit(1),
        "remainder": col("gap") - col("amount"),
    }
    matches = union_by_name(
        ranked.withColumns(single_item_columns),
        _generate_candidate_pairs(ranked, tolerance),
    ).where(F.abs("remainder") <= tolerance)
    best_matches = first_per_key(
        matches,
        PROVIDER_DAY_KEYS,
        ["item_count", F.abs("remainder"), "item_no", "partner_no"],
    )
    return best_matches.select(
        *PROVIDER_DAY_KEYS, "method", col("item_no").alias("own_no"), "partner_no"
    )


def _remove_offsetting_items(items: DataFrame, tolerance: Decimal) -> DataFrame:
    """Prune `items` until removing any further item or pair would leave more than the tolerance unexplained.

    Items are grouped by amount. Each pass applies all removals of one sign that fit the tolerance, alternating signs.
    Closely spaced amounts need more passes, so a variance is finished in a single task as soon as it is small
    enough. Only larger variances need distributed passes.
    """
    spark = items.sparkSession
    level_keys = [*PROVIDER_DAY_KEYS, "amount"]
    active = items.groupBy(*level_keys, "gap").agg(
        count("*").alias("copies"), F.min("item_no").alias("first_no")
    )
    converged_path = new_temp_path(spark, "settled-amounts")
    fits_in_task = col("level_count") <= group_limit(items)
    for sign in cycle((1, -1)):
        # A checkpoint would retain Spark's size estimate, whose digit count multiplies with every pass.
        active = stored(active, "amounts")
        removals = stored(_removals(active, tolerance), "removals")
        pending_keys = _disable_broadcast(
            removals.select(*PROVIDER_DAY_KEYS, "level_count").distinct()
        )
        small_groups, large_groups = (
            skew_safe_join(
                active, pending_keys.where(condition), PROVIDER_DAY_KEYS, "left_semi"
            )
            for condition in (fits_in_task, ~fits_in_task)
        )
        converged = union_by_name(
            skew_safe_join(active, pending_keys, PROVIDER_DAY_KEYS, "left_anti"),
            _finish_removals_in_tasks(small_groups, sign, tolerance),
        )
        converged.drop("gap").write.parquet(converged_path, mode="append")
        if removals.where(~fits_in_task).isEmpty():
            break
        remaining = skew_safe_join(
            large_groups,
            _disable_broadcast(
                _count_removals_within_tolerance(
                    removals.where(~fits_in_task & (col("side") == sign))
                )
            ),
            level_keys,
        )
        remaining = remaining.withColumn(
            "copies", col("copies") - coalesce("removed", lit(0))
        ).drop("removed")
        active = remaining.where(col("copies") > 0)
    items_with_counts = skew_safe_join(
        items,
        _disable_broadcast(
            spark.read.schema(active.drop("gap").schema).parquet(converged_path)
        ),
        level_keys,
        "inner",
    )
    return items_with_counts.where(
        col("item_no") < col("first_no") + col("copies")
    ).drop("first_no", "copies")


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark estimates Parquet data by file size although it is far larger uncompressed."""
    return df.hint("merge")


def _finish_removals_in_tasks(
    levels: DataFrame, first_sign: int, tolerance: Decimal
) -> DataFrame:
    """Return the `levels` left after running all remaining passes in a single task per variance.

    Mirrors `_removals` and `_count_removals_within_tolerance` using fixed-point integer arithmetic.
    """
    scale = levels.schema["amount"].dataType.scale

    def to_fixed_point(amount: Decimal) -> int:
        numerator, denominator = amount.as_integer_ratio()
        return numerator * 10**scale // denominator

    def prune_group(group: pa.Table) -> pa.Table:
        exact_amounts = np.array(
            [to_fixed_point(amount) for amount in group["amount"].to_pylist()], object
        )
        sort_indices = np.argsort(2 * abs(exact_amounts) + (exact_amounts > 0))
        group, exact_amounts = group.take(sort_indices), exact_amounts[sort_indices]
        amounts = (
            exact_amounts.astype(np.int64)
            if abs(exact_amounts[-1]) < 2**63
            else exact_amounts
        )
        counts = group["copies"].to_numpy().copy()
        unexplained = to_fixed_point(group["gap"][0].as_py()) - exact_amounts.dot(
            counts
        )
        sign = first_sign
        idle_passes = 0
        while idle_passes < 2:
            active_indices = np.flatnonzero(counts)
            signed_amounts = sign * amounts[active_indices]
            budget = to_fixed_point(tolerance) - sign * unexplained
            partner_amounts = np.minimum(np.append(0, signed_amounts[:-1]), 0)
            costs = signed_amounts + partner_amounts
            candidates = np.flatnonzero((signed_amounts > 0) & (costs <= budget))[
                ::sign
            ]
            for candidate in candidates[np.argsort(costs[candidates], kind="stable")]:
                if (cost := int(costs[candidate])) > budget:
                    break
                removal_indices = active_indices[
                    (
                        [candidate - 1, candidate]
                        if partner_amounts[candidate]
                        else [candidate]
                    )
                ]
                removal_count = min(
                    int(counts[removal_indices].min()),
                    budget // cost if cost else math.inf,
                )
                counts[removal_indices] -= removal_count
                budget = budget - cost * removal_count
                unexplained = unexplained + sign * cost * removal_count
            sign = -sign
            idle_passes = 0 if len(candidates) else idle_passes + 1
        return (
            group.drop_columns("copies")
            .append_column("copies", pa.array(counts))
            .filter(counts > 0)
        )

    return levels.groupBy(*PROVIDER_DAY_KEYS).applyInArrow(prune_group, levels.schema)


def _removals(levels: DataFrame, tolerance: Decimal) -> DataFrame:
    """Return each removable amount, paired with the next smaller one by magnitude if their signs differ.

    If any pair is removable, so is a single item or an adjacent pair in this order. Removals with the same sign
    (`side`) never share an amount. Each consumes its `cost` from that sign's tolerance budget (`room`), and
    `times` is how often the available items allow it to be applied.
    """
    group_totals = levels.groupBy(*PROVIDER_DAY_KEYS).agg(
        F.sum(col("amount") * col("copies")).alias("explained"),
        count("*").alias("level_count"),
    )
    with_previous = with_window_columns(
        levels,
        PROVIDER_DAY_KEYS,
        [F.abs("amount"), "amount"],
        previous=["amount", "copies"],
    )
    sign = signum("amount").cast("int")
    partner = when(signum("previous.amount") != sign, col("previous"))
    candidates = skew_safe_join(
        with_previous, _disable_broadcast(group_totals), PROVIDER_DAY_KEYS
    ).select(
        *PROVIDER_DAY_KEYS,
        "level_count",
        "amount",
        sign.alias("side"),
        partner["amount"].alias("partner"),
        F.abs(col("amount") + coalesce(partner["amount"], lit(0))).alias("cost"),
        least("copies", partner["copies"]).alias("times"),
        (tolerance - sign * (col("gap") - col("explained"))).alias("room"),
    )
    return candidates.where(col("cost") <= col("room"))


def _count_removals_within_tolerance(removals: DataFrame) -> DataFrame:
    """Count the items `removed` per amount by applying `removals`, lowest cost first, within the tolerance budget."""
    with_running_cost = with_window_columns(
        removals,
        PROVIDER_DAY_KEYS,
        ["cost", "amount"],
        totals={"spent": expr("cost * times")},
    )
    removed = expr(
        "IF(spent <= room, times, (room - spent + cost * times) DIV cost)"
    ).alias("removed")
    amounts = explode(array_compact(array("amount", "partner"))).alias("amount")
    return with_running_cost.select(*PROVIDER_DAY_KEYS, amounts, removed).where(
        col("removed") > 0
    )


def _generate_candidate_pairs(ranked: DataFrame, tolerance: Decimal) -> DataFrame:
    """Generate at most six candidate pairs per item, including a match within tolerance whenever one exists.

    Amounts are grouped into buckets as wide as the tolerance. An item's matching range spans two
    bucket widths, so if a bucket contains any match, its minimum or maximum amount also matches.
    """
    bucket_width = max(tolerance, Decimal("0.000001"))
    item = struct("amount", "item_no")
    complement = col("gap") - col("amount")
    pairable = ranked.where(
        complement.between(col("lowest") - tolerance, col("highest") + tolerance)
    )
    bucket_extremes = pairable.groupBy(
        *PROVIDER_DAY_KEYS, floor(col("amount") / bucket_width).alias("cell")
    ).agg(array(F.min(item), F.max(item)).alias("partners"))
    probe_buckets = array(
        *(floor(complement / bucket_width) + offset for offset in (-1, 0, 1))
    )
    probes = pairable.select(
        *PROVIDER_DAY_KEYS,
        "item_no",
        complement.alias("wanted"),
        explode(probe_buckets).alias("cell"),
    )
    return (
        skew_safe_join(probes, bucket_extremes, [*PROVIDER_DAY_KEYS, "cell"], "inner")
        .withColumn("partner", explode("partners"))
        .where(col("partner.item_no") != col("item_no"))
        .select(
            *PROVIDER_DAY_KEYS,
            "item_no",
            col("partner.item_no").alias("partner_no"),
            lit("PAIR").alias("method"),
            lit(2).alias("item_count"),
            (col("wanted") - col("partner.amount")).alias("remainder"),
        )
    )


def _with_item_kind(items: DataFrame, payments: DataFrame) -> DataFrame:
    payment_lookup = payments.select(
        "claim_id",
        "payment_batch_date",
        "payment_status",
        col("provider_npi").alias("paid_provider"),
    )
    kind = first_matching_check(
        {
            "PAYMENT_NOT_POSTED": col("line").isNull(),
            "ANONYMOUS_LINE": col("claim_id").isNull(),
            "ADJUSTMENT": col("claim_id") == _ADJUSTMENT,
            "NO_SUCH_PAYMENT": col("payment_status").isNull(),
            "RETURNED_PAYMENT": is_returned(),
            "POSTED_ON_OTHER_DATE": col("payment_batch_date") != col("payment_date"),
            "POSTED_TO_OTHER_PROVIDER": ~col("paid_provider").eqNullSafe(
                col("provider_npi")
            ),
            "POSTED_REPEATEDLY": col("line_count") > 1,
            "AMOUNT_DIFFERS": lit(True),
        }
    )
    return skew_safe_join(
        items, _disable_broadcast(payment_lookup), ["claim_id"]
    ).withColumn("item_kind", kind)
