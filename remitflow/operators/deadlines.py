"""SLA checks for the bank cutoff, response window, settlement, reporting and retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    hour,
    lit,
    when,
)

from remitflow import policy
from remitflow.functions.dates import (
    add_business_days,
    as_utc,
    bank_time,
    hours,
    utc_literal,
)
from remitflow.functions.identifiers import confirmation_key, rejection_key
from remitflow.functions.money import coalesce_to_zero, total
from remitflow.functions.states import has_status
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.schemas import AMOUNT, DATE, UTC_TIMESTAMP


def get_submitted_runs(runs: DataFrame) -> DataFrame:
    """Return runs that submitted a file, with the processor's response `deadline`."""
    submitted = runs.where(col("submitted_at").isNotNull())
    return submitted.withColumn(
        "deadline", col("submitted_at") + hours(policy.RESPONSE_WAIT_HOURS)
    )


def build_cutoff_report(runs: DataFrame, payments: DataFrame) -> DataFrame:
    """Report each submitted file's bank processing date and the amount delayed past its batch date."""
    local_time = bank_time(col("submitted_at"))
    is_late = hour(local_time) >= policy.SUBMISSION_CUTOFF_HOUR
    last_cutoff_date = when(is_late, local_time.cast(DATE)).otherwise(
        date_sub(local_time.cast(DATE), 1)
    )
    submitted = get_submitted_runs(runs).select(
        "batch_date",
        local_time.alias("submitted_eastern"),
        is_late.alias("is_late"),
        add_business_days(last_cutoff_date, 1).alias("processing_date"),
    )
    batches = payments.groupBy("payment_batch_date").agg(
        count("*").alias("delayed_claims"), total(AMOUNT).alias("delayed_amount")
    )
    batch_date = col("batch_date")
    is_delayed_batch = (col("payment_batch_date") == batch_date) & (
        col("processing_date") > batch_date
    )
    report = submitted.join(batches, is_delayed_batch, "left").drop(
        "payment_batch_date"
    )
    return report.withColumns(coalesce_to_zero("delayed_claims", "delayed_amount"))


def summarize_response_arrivals(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Count response files by type for each submitted batch and report whether it was confirmed by the deadline."""
    batch_date = col("batch_date")
    file_key = col("file_key")
    received_at = col("received_at")
    expected = (
        get_submitted_runs(runs)
        .withColumns(
            {
                "confirmation_key": confirmation_key(batch_date),
                "rejection_key": rejection_key(batch_date),
            }
        )
        .withColumn("file_key", explode(array("confirmation_key", "rejection_key")))
    )
    received_files = skew_safe_join(
        files.select("file_id", "file_key", "received_at").distinct(),
        expected,
        ["file_key"],
        "inner",
    )
    confirmed_at = when(file_key == col("confirmation_key"), received_at)
    batches = (
        union_by_name(received_files, expected)
        .groupBy("batch_date", "confirmation_key", "rejection_key", "deadline")
        .agg(
            count(confirmed_at).alias("confirmation_files"),
            count(when(file_key == col("rejection_key"), received_at)).alias(
                "rejection_files"
            ),
            count_if(received_at > col("deadline")).alias("late_files"),
            F.min(confirmed_at).alias("first_confirmation_at"),
        )
    )
    first_confirmed_at = col("first_confirmation_at")
    outcome = (
        when(first_confirmed_at.isNull(), "MISSING")
        .when(first_confirmed_at > col("deadline"), "LATE")
        .otherwise("ON_TIME")
    )
    return batches.withColumn("outcome", outcome).drop("deadline")


def find_sla_breaches(
    payments: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Find settlements and reconciliations that completed late or are overdue at `as_of`."""
    today = lit(as_utc(as_of).date())
    due_date = col("due_date")
    done_date = col("done_date")
    is_tracked = has_status(policy.SUBMITTED) | (
        has_status(policy.SETTLED) & col("settlement_date").isNotNull()
    )
    settlements = (
        payments.where(is_tracked)
        .select(
            lit("SETTLEMENT").alias("kind"),
            col("payment_batch_date").alias("batch_date"),
            "claim_id",
            "provider_npi",
            add_business_days(
                "payment_batch_date", policy.SETTLEMENT_BUSINESS_DAYS
            ).alias("due_date"),
            when(has_status(policy.SETTLED), col("settlement_date")).alias("done_date"),
        )
        .where(coalesce(done_date, today) > due_date)
    )
    end_time = bank_time(coalesce("reconciled_at", utc_literal(as_of)))
    reconciliations = (
        runs.withColumn("due_date", add_business_days("batch_date", 1))
        .where(
            end_time
            > due_date.cast(UTC_TIMESTAMP) + hours(policy.RECONCILIATION_DUE_HOUR)
        )
        .select(
            lit("RECONCILIATION").alias("kind"),
            "batch_date",
            "due_date",
            bank_time(col("reconciled_at")).cast(DATE).alias("done_date"),
        )
    )
    breaches = union_by_name(settlements, reconciliations)
    return breaches.withColumn(
        "days_late", datediff(coalesce(done_date, today), due_date)
    )


def compute_retention_status(payments: DataFrame, as_of: date) -> DataFrame:
    """Compute each payment's retention end date and whether it has passed. Does not delete any data."""
    keep_until = add_months("payment_batch_date", 12 * policy.RETENTION_YEARS)
    return payments.select(
        "claim_id",
        "payment_batch_date",
        keep_until.alias("keep_until"),
        (keep_until < as_of).alias("expired"),
        datediff(keep_until, lit(as_of)).alias("days_left"),
    )
