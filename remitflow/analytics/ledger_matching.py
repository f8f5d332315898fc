"""Match individual payments to general ledger (GL) lines. `gl_lines` always holds dated claim payment lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lead, lit, struct, when

from remitflow import policy
from remitflow.functions.findings import first_matching_check
from remitflow.functions.identifiers import named_claim
from remitflow.functions.money import ledger_total
from remitflow.functions.states import is_returned
from remitflow.operators.fact import join_gl_statuses, get_latest_gl_statuses
from remitflow.operators.keyed import first_per_key, union_by_name
from remitflow.operators.ordered import with_row_number
from remitflow.operators.reconciliation import MATCHED, join_paid_and_ledger_totals
from remitflow.schemas import AMOUNT, LEDGER_VARIANCE, LEDGER_TOTAL
from remitflow.session import materialize


def join_one_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Perform a one-to-one full outer join, pairing the nth left row with the nth right row for each join key.

    The inputs must share no columns other than `keys`. `order` lists the sort columns of both inputs.
    """
    combined = union_by_name(left.withColumn("_is_left", lit(True)), right)
    numbered = with_row_number(combined, [*keys, "_is_left"], order, "_turn")
    value_columns = [
        name for name in (*left.columns, *right.columns) if name not in keys
    ]
    return (
        numbered.groupBy(*keys, "_turn")
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .drop("_turn")
    )


def match_payments(payments: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Match each payment to the first debit referencing its claim, or else to an unreferenced debit of equal amount."""
    is_unreferenced = col("description") == policy.CLAIM_PAYMENT_PREFIX
    debits = materialize(
        gl_lines.where(col("entered_debit") != 0).select(
            named_claim(col("description")).alias("claim_id"),
            when(is_unreferenced, col("provider_npi")).alias("provider_npi"),
            struct("accounting_date", "page_id", "position", "entered_debit").alias(
                "line"
            ),
        )
    )
    first_claim_debits = first_per_key(
        debits.dropna(subset="claim_id").drop("provider_npi"), ["claim_id"], ["line"]
    )
    fallback_keys = ["provider_npi", "payment_batch_date", AMOUNT]
    by_reference = materialize(
        payments.select("claim_id", *fallback_keys).join(
            first_claim_debits, "claim_id", "left"
        )
    )

    has_line = col("line").isNotNull()
    unreferenced_debits = debits.dropna(subset="provider_npi").select(
        "provider_npi",
        col("line.accounting_date").alias("payment_batch_date"),
        col("line.entered_debit").alias(AMOUNT),
        "line",
    )
    by_amount = join_one_to_one(
        by_reference.where(~has_line).drop("line"),
        unreferenced_debits,
        fallback_keys,
        ["claim_id", "line"],
    )
    reference_matches = by_reference.where(has_line).withColumn(
        "match_type", lit("REFERENCE")
    )
    fallback_results = by_amount.dropna(subset="claim_id").withColumn(
        "match_type", when(has_line, "AMOUNT").otherwise("NONE")
    )
    return reference_matches.unionByName(fallback_results).select(
        "claim_id",
        "match_type",
        "line.page_id",
        "line.position",
        (col("line.entered_debit") - col(AMOUNT))
        .cast(LEDGER_VARIANCE)
        .alias("amount_difference"),
        datediff("line.accounting_date", "payment_batch_date").alias("lag_days"),
    )


def find_disputed_marks(
    payments: DataFrame, gl_lines: DataFrame, gl_statuses: DataFrame
) -> DataFrame:
    """Return payments whose latest GL reconciliation status is inconsistent with the ledger lines.

    A payment counts as booked when its line differs by less than one cent, which allows for unrounded
    postings. Findings cover a matched status with a missing line or a different amount, and booked
    payments that finance has not yet marked as matched.
    """
    has_matched_status = col("gl_reconciliation_status").eqNullSafe(MATCHED)
    is_booked = F.abs("amount_difference") * 100 < 1
    finding = first_matching_check(
        {
            "MATCHED_WITHOUT_LINE": has_matched_status & col("page_id").isNull(),
            "MATCHED_WITH_OTHER_AMOUNT": has_matched_status & ~is_booked,
            "BOOKED_BUT_NOT_MATCHED": ~has_matched_status & is_booked,
        }
    )
    detail_columns = [
        "gl_reconciliation_status",
        "page_id",
        "position",
        "amount_difference",
    ]
    return (
        join_gl_statuses(payments, get_latest_gl_statuses(gl_statuses))
        .join(match_payments(payments, gl_lines), "claim_id")
        .select(
            "claim_id",
            "ach_batch_id",
            AMOUNT,
            finding.alias("finding"),
            *detail_columns
        )
        .dropna(subset="finding")
    )


def find_uncredited_returns(payments: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Return rejected and reversed payments whose ledger debits have not been fully offset by credits."""
    ledger_totals = gl_lines.groupBy(
        named_claim(col("description")).alias("claim_id")
    ).agg(
        ledger_total("entered_debit").alias("debited"),
        ledger_total("entered_credit").alias("credited"),
        F.max("accounting_date").alias("last_posting_date"),
    )
    return (
        payments.where(is_returned())
        .select("claim_id", "provider_npi", "payment_batch_date", "payment_status")
        .join(ledger_totals, "claim_id")
        .withColumn(
            "overstated", (col("debited") - col("credited")).cast(LEDGER_VARIANCE)
        )
        .where(col("overstated") * 100 >= 1)
    )


def find_duplicate_postings(gl_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments referenced by two or more ledger debits, with the excess amount posted."""
    duplicate_postings = (
        gl_lines.where(col("entered_debit") > 0)
        .groupBy(named_claim(col("description")).alias("claim_id"))
        .agg(
            count("*").alias("posting_count"),
            ledger_total("entered_debit").alias("posted_amount"),
            F.min("accounting_date").alias("first_posting_date"),
            F.max("accounting_date").alias("last_posting_date"),
        )
        .where(col("posting_count") > 1)
    )
    return duplicate_postings.join(payments, "claim_id").select(
        "claim_id",
        "provider_npi",
        "posting_count",
        "posted_amount",
        (col("posted_amount") - col(AMOUNT))
        .cast(LEDGER_VARIANCE)
        .alias("excess_amount"),
        "first_posting_date",
        "last_posting_date",
    )


def clear_payments_fifo(payments: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Clear each provider's daily payments against its daily debits in FIFO order.

    The running totals of both sides are merged into one sorted sequence. Each interval between consecutive
    totals is allocated to the earliest payment date and ledger date whose running totals cover it, or to
    only one of them once the other side is exhausted. Window partitions hold at most two rows per calendar day.
    """
    debits = gl_lines.where(
        (col("entered_debit") > 0) & col("provider_npi").isNotNull()
    )
    daily_totals = join_paid_and_ledger_totals(
        payments.where(col(AMOUNT) > 0), debits
    ).withColumnRenamed("payment_date", "day")
    unpivoted = daily_totals.unpivot(
        ["provider_npi", "day"], ["paid_amount", "gl_amount"], "side", "amount"
    )
    side, amount = col("side"), col("amount")

    provider_window = Window.partitionBy("provider_npi")
    day_window = provider_window.orderBy("day")
    running_total = when(
        side == "paid_amount",
        F.sum(when(side == "paid_amount", amount)).over(day_window),
    ).otherwise(F.sum(when(side == "gl_amount", amount)).over(day_window))
    total_desc_window = provider_window.orderBy(desc("reach"))
    allocations = (
        unpivoted.where(amount > 0)
        .withColumn("reach", running_total.cast(LEDGER_TOTAL))
        .select(
            "provider_npi",
            F.min(when(side == "paid_amount", col("day")))
            .over(total_desc_window)
            .alias("payment_date"),
            F.min(when(side == "gl_amount", col("day")))
            .over(total_desc_window)
            .alias("gl_date"),
            (col("reach") - lead("reach", 1, 0).over(total_desc_window))
            .cast(LEDGER_TOTAL)
            .alias("amount"),
        )
    )
    return allocations.where(amount > 0)
