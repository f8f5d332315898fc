"""Net provider debt from negative batch totals against later transfers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    when,
)

from remitflow.functions.money import to_cents, total
from remitflow.operators.keyed import union_by_name
from remitflow.schemas import AMOUNT, DOLLAR_TOTAL


def carry_forward(payments: DataFrame) -> DataFrame:
    """Compute provider batch totals, carrying negative balances forward since a bank credit cannot be negative.

    Payouts are never reversed, so cumulative payouts equal the peak of the running net total.
    Debt is that peak minus the current running total, so no row-by-row recursion is needed.
    """
    provider_window = Window.partitionBy("provider_npi").orderBy("payment_batch_date")
    running_max = greatest(F.max("running_net").over(provider_window), lit(0))
    payout = col("net_amount") - col("debt_before") + col("debt_after")
    return (
        payments.groupBy("provider_npi", "payment_batch_date")
        .agg(total(AMOUNT).alias("net_amount"))
        .withColumn(
            "running_net", F.sum("net_amount").over(provider_window).cast(DOLLAR_TOTAL)
        )
        .withColumn("debt_after", (running_max - col("running_net")).cast(DOLLAR_TOTAL))
        .withColumn("debt_before", lag("debt_after", 1, 0).over(provider_window))
        .withColumn("payout", payout.cast(DOLLAR_TOTAL))
        .select(
            "provider_npi",
            "payment_batch_date",
            "net_amount",
            "debt_before",
            "payout",
            "debt_after",
        )
    )


def compute_debt_aging(
    payments: DataFrame, as_of: date, stale_after_days: int
) -> DataFrame:
    """Return providers in debt at `as_of`, with the dates the current debt began and was last reduced.

    A debt `is_stale` after `stale_after_days` without a reduction. Additional debt does not reset that count.
    """
    batch_date = col("payment_batch_date")
    debt_before = col("debt_before")
    debt_after = col("debt_after")
    reduced_on = col("last_reduced_on")
    return (
        carry_forward(payments.where(batch_date <= as_of))
        .groupBy("provider_npi")
        .agg(
            max_by(debt_after, batch_date).alias("debt"),
            F.max(when(debt_before == 0, batch_date)).alias("owed_since"),
            F.max(when(debt_after < debt_before, batch_date)).alias("last_reduced_on"),
        )
        .where(col("debt") > 0)
        .withColumn("last_reduced_on", when(reduced_on > col("owed_since"), reduced_on))
        .withColumn(
            "idle_days", datediff(lit(as_of), coalesce(reduced_on, "owed_since"))
        )
        .withColumn("is_stale", col("idle_days") >= stale_after_days)
    )


def compute_closing_debts(
    opening_balances: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return providers with outstanding `debt` after applying subsequent payments to a single date's balances."""
    carried_forward = opening_balances.select(
        "provider_npi",
        col("batch_date").alias("payment_batch_date"),
        (-col("debt_after")).alias(AMOUNT),
    )
    closing_debt = max_by("debt_after", "payment_batch_date").alias("debt")
    return (
        carry_forward(union_by_name(carried_forward, payments))
        .groupBy("provider_npi")
        .agg(closing_debt)
        .where(col("debt") > 0)
    )


def compute_balances(claims: DataFrame, debts: DataFrame) -> DataFrame:
    """Compute one batch's `net_amount`, `debt_before` and `debt_after` for each provider with claims or debt."""
    by_provider = union_by_name(claims, debts).groupBy("provider_npi")
    totals = by_provider.agg(
        total(AMOUNT).alias("net_amount"), total("debt").alias("debt_before")
    )
    return totals.withColumn(
        "debt_after", greatest(col("debt_before") - col("net_amount"), lit(0))
    )


def payouts(totals: DataFrame, balances: DataFrame) -> DataFrame:
    """Deduct debt from provider totals and keep positive payouts. Totals with no match in `balances` pass through."""
    debt = col("debt_before")
    payout = (col("total_amount") - coalesce(debt, lit(0))).cast(DOLLAR_TOTAL)
    keys = ["batch_date", "provider_npi"]
    payable = totals.join(balances.select(*keys, debt), keys, "left").where(
        debt.isNull() | (payout > 0)
    )
    return payable.withColumns(
        {"total_amount": payout, "total_cents": to_cents(payout)}
    ).drop("debt_before")
