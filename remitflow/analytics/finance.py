"""Financial reports for accounting and treasury."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    greatest,
    grouping,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from remitflow import policy
from remitflow.functions.dates import age_band, month_start
from remitflow.functions.money import (
    ledger_total,
    coalesce_to_zero,
    round_half_even,
    total,
)
from remitflow.functions.states import has_status, is_live, is_payable, is_returned
from remitflow.operators.fact import GL_STATUS_KEYS, get_latest_gl_statuses
from remitflow.operators.keyed import union_by_name
from remitflow.operators.reconciliation import MATCHED
from remitflow.operators.selection import filter_adjudicated_as_of, adjudication_date
from remitflow.operators.versions import newest_versions
from remitflow.schemas import AMOUNT, DOLLAR_TOTAL, INT, LEDGER_VARIANCE


def month_end_close(payments: DataFrame, gl_lines: DataFrame) -> DataFrame:
    """Sum payments, returns and claim payment ledger lines by month and provider, with monthly and grand totals."""
    payments_with_month = payments.withColumn(
        "month", month_start("payment_batch_date")
    )
    lines_with_month = gl_lines.withColumn("month", month_start("accounting_date"))
    # A rollup over empty input has no grand total, so always add a placeholder row with no month or amount.
    placeholder_row = payments.sparkSession.range(1).select()
    level = get(
        lit(["PROVIDER", "MONTH", "TOTAL"]),
        grouping("month") + grouping("provider_npi"),
    )
    measures = {
        "sent_amount": total(AMOUNT),
        "returned_amount": total(AMOUNT, is_returned()),
        "gl_debits": ledger_total("entered_debit"),
        "gl_credits": ledger_total("entered_credit"),
    }
    net_sent = col("sent_amount") - col("returned_amount")
    net_posted = col("gl_debits") - col("gl_credits")
    return (
        union_by_name(payments_with_month, lines_with_month, placeholder_row)
        .rollup("month", "provider_npi")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .where(col("month").isNotNull() | (col("level") == "TOTAL"))
        .select("level", "month", "provider_npi", *measures)
        .withColumn("difference", (net_sent - net_posted).cast(LEDGER_VARIANCE))
    )


def compute_unmatched_payment_aging(
    payments: DataFrame, gl_statuses: DataFrame, as_of: date
) -> DataFrame:
    """Summarize payments whose latest GL status is missing or not matched, by status and age band."""
    gl_status = coalesce("gl_reconciliation_status", lit("NO_MARK"))
    payment_age_band = age_band(datediff(lit(as_of), "payment_batch_date"))
    return (
        payments.join(get_latest_gl_statuses(gl_statuses), GL_STATUS_KEYS, "left")
        .where(gl_status != MATCHED)
        .groupBy(
            gl_status.alias("gl_status"),
            "payment_status",
            payment_age_band.alias("age_band"),
        )
        .agg(
            count("*").alias("payment_count"),
            total(AMOUNT).alias("payment_amount"),
            total(F.abs("variance_amount_usd")).alias("absolute_variance"),
        )
    )


def compute_unpaid_liability(
    adjudications: DataFrame, payments: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute approved but unpaid amounts as of each date in `month_ends`, by provider and age band.

    Claims are deduplicated to their latest version in each period between consecutive dates. That
    version is carried forward until a version from a later period supersedes it.
    """
    period_ends = sorted(month_ends)
    period_end = coalesce(
        *(when(adjudication_date() <= end, lit(end)) for end in period_ends)
    )
    with_period_end = filter_adjudicated_as_of(
        adjudications, period_ends[-1]
    ).withColumn("period_end", period_end)
    superseded_on = lead("period_end").over(
        Window.partitionBy("claim_id").orderBy("period_end")
    )
    versions = newest_versions(with_period_end, per=["period_end"]).withColumn(
        "superseded_on", superseded_on
    )

    month_end = col("month_end")
    closed_on = least("superseded_on", "payment_batch_date")
    return (
        versions.where(is_payable())
        .join(payments.select("claim_id", "payment_batch_date"), "claim_id", "left")
        .withColumn("month_end", explode(lit(period_ends)))
        .where(
            (month_end >= col("period_end"))
            & (closed_on.isNull() | (month_end < closed_on))
        )
        .groupBy(
            "month_end",
            "provider_npi",
            age_band(datediff(month_end, adjudication_date())).alias("age_band"),
        )
        .agg(
            count("*").alias("claim_count"),
            total(round_half_even(AMOUNT)).alias("owed_amount"),
        )
    )


def compute_cash_in_transit(
    payments: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily balance of sent but unsettled payments from `start_date` through `end_date`.

    To avoid exploding payments into daily rows, each emits a sent event and an optional settled event.
    Events are netted per provider and day; a provider is counted while its running payment count is positive.
    """
    sent_on = greatest("payment_batch_date", lit(start_date))
    settled_on = when(has_status(policy.SETTLED), col("settlement_date"))
    sent_event = struct(sent_on.alias("day"), lit(1).alias("sign"))
    settled_event = struct(settled_on.alias("day"), lit(-1).alias("sign"))
    provider_deltas = (
        payments.where(has_status(policy.SUBMITTED) | (settled_on > sent_on))
        .select("provider_npi", AMOUNT, inline(array(sent_event, settled_event)))
        .where(col("day") <= end_date)
        .groupBy("provider_npi", "day")
        .agg(
            F.sum("sign").alias("payment_count"),
            total(col(AMOUNT) * col("sign")).alias("amount"),
        )
    )
    closing_count = F.sum("payment_count").over(
        Window.partitionBy("provider_npi").orderBy("day")
    )
    opening_count = closing_count - col("payment_count")
    deltas = provider_deltas.withColumn(
        "provider_count", (closing_count > 0).cast(INT) - (opening_count > 0).cast(INT)
    )

    agg_exprs = [
        F.sum(name).alias(name) for name in ("payment_count", "provider_count")
    ] + [total("amount").alias("amount")]
    start_placeholder = payments.sparkSession.range(1).select(
        lit(start_date).alias("day")
    )
    return (
        union_by_name(deltas.groupBy("day").agg(*agg_exprs), start_placeholder)
        .withColumn("calendar_date", explode(sequence("day", lit(end_date))))
        .groupBy("calendar_date")
        .agg(*agg_exprs)
        .withColumns(coalesce_to_zero("payment_count", "provider_count"))
    )


def payment_cube(payments: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Aggregate payments by month, decision, network and status, including all subtotals.

    Payments are pre-aggregated per provider to reduce the input to the cube's 16 grouping sets.
    """
    dimensions = ["month", "adjudication_decision", "network_status", "payment_status"]
    network_statuses = newest_versions(adjudications).select(
        "claim_id", "network_status"
    )
    per_provider = (
        payments.withColumn("month", month_start("payment_batch_date"))
        .join(network_statuses, "claim_id", "left")
        .groupBy(*dimensions, "provider_npi")
        .agg(count("*").alias("payment_count"), total(AMOUNT).alias("amount"))
    )
    cube = per_provider.cube(*dimensions).agg(
        grouping_id().cast(INT).alias("rolled_up"),
        F.sum("payment_count").alias("payment_count"),
        count_distinct("provider_npi").alias("provider_count"),
        total("amount").alias("amount"),
    )
    return cube.select(
        "rolled_up", *dimensions, "payment_count", "provider_count", "amount"
    )


def member_year_to_date(payments: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date totals of live payments for each member.

    Each provider is counted only in the first month it was paid for the member that year, which turns
    the running distinct count into a running sum. Window partitions hold at most twelve rows.
    """
    per_provider = (
        payments.where(is_live() & col("member_id").isNotNull())
        .groupBy(
            "member_id",
            "provider_npi",
            month_start("payment_batch_date").alias("month"),
        )
        .agg(count("*").alias("claim_count"), total(AMOUNT).alias("paid_amount"))
    )
    first_month = F.min("month").over(
        Window.partitionBy("member_id", "provider_npi", year("month"))
    )
    monthly_totals = (
        per_provider.withColumn("is_new_provider", col("month") == first_month)
        .groupBy("member_id", "month")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("paid_amount").alias("paid_amount"),
            count_if("is_new_provider").alias("new_providers"),
        )
    )
    ytd_window = Window.partitionBy("member_id", year("month")).orderBy("month")
    return monthly_totals.withColumns(
        {
            "year_to_date_amount": F.sum("paid_amount")
            .over(ytd_window)
            .cast(DOLLAR_TOTAL),
            "year_to_date_providers": F.sum("new_providers").over(ytd_window),
        }
    ).drop("new_providers")
