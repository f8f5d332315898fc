"""Replay past payment runs from the claim feed and compare them with recorded payments."""

from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, lead, lit, size

from remitflow.functions.dates import utc_literal
from remitflow.functions.findings import first_matching_check
from remitflow.functions.money import total
from remitflow.operators import selection
from remitflow.operators.accounts import attach_bank_details
from remitflow.operators.keyed import first_per_key
from remitflow.operators.versions import newest_versions
from remitflow.schemas import AMOUNT


def replay_batches(
    adjudications: DataFrame, accounts: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each claim that `runs` would have paid, assuming no prior payments, priced as of its `batch_date`.

    Runs, one per day, are ordered by cutoff time. A version is effective from the first run whose cutoff includes it
    until a run includes a newer version, so the full history is replayed in a single pass over the feed.
    """
    schedule = runs.select("started_at", "batch_date").collect()
    run_cutoffs = sorted(
        (min(started_at, datetime.combine(day, time.max)), day)
        for started_at, day in schedule
    )
    cutoff_times = array(*(utc_literal(cutoff) for cutoff, _ in run_cutoffs)).cast(
        "array<timestamp_ntz>"
    )
    batch_dates = array(*(lit(day) for _, day in run_cutoffs)).cast("array<date>")

    prior_run_count = size(
        F.filter(cutoff_times, lambda cutoff: cutoff < col("adjudicated_at"))
    )
    versions = (
        selection.filter_payable(adjudications)
        .dropna(subset="adjudicated_at")
        .withColumn("first_run", prior_run_count)
    )
    first_run = col("first_run")
    latest_per_run = newest_versions(
        attach_bank_details(versions.where(first_run < len(run_cutoffs)), accounts),
        ["first_run"],
    )

    superseding_run = lead(first_run, 1, len(run_cutoffs)).over(
        Window.partitionBy("claim_id").orderBy(first_run)
    )
    attempts = latest_per_run.withColumn(
        "batch_date",
        array_min(F.slice(batch_dates, first_run + 1, superseding_run - first_run)),
    )
    return first_per_key(
        selection.filter_ready_to_pay(selection.price(attempts)),
        ["claim_id"],
        ["batch_date"],
    )


def compare_with_payments(replayed: DataFrame, payments: DataFrame) -> DataFrame:
    """Full outer join replayed and recorded payments by claim, reporting the first difference as `outcome`."""

    def select_with_prefix(df: DataFrame, date_column: str, prefix: str) -> DataFrame:
        selected = df.select("claim_id", date_column, "provider_npi", AMOUNT)
        return selected.toDF(
            "claim_id", f"{prefix}_date", f"{prefix}_provider_npi", f"{prefix}_amount"
        )

    joined = select_with_prefix(replayed, "batch_date", "replay").join(
        select_with_prefix(payments, "payment_batch_date", "paid"), "claim_id", "full"
    )
    paid_date = col("paid_date")
    replay_date = col("replay_date")
    outcome = first_matching_check(
        {
            "NOT_RECORDED": paid_date.isNull(),
            "NOT_SELECTED": replay_date.isNull(),
            "PAID_EARLIER": paid_date < replay_date,
            "PAID_LATER": paid_date > replay_date,
            "OTHER_PROVIDER": col("paid_provider_npi") != col("replay_provider_npi"),
            "OTHER_AMOUNT": col("paid_amount") != col("replay_amount"),
            "SAME": lit(True),
        }
    )
    return joined.select("claim_id", outcome.alias("outcome"), *joined.columns[1:])


def summarize_outcomes(comparison: DataFrame) -> DataFrame:
    """Return the claim count and the replayed and paid totals for each outcome."""
    sums = (total(name).alias(name) for name in ("replay_amount", "paid_amount"))
    return comparison.groupBy("outcome").agg(count("*").alias("claim_count"), *sums)
