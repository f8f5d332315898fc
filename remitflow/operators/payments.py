"""Payment lifecycle: submitted in a batch, then settled or rejected by the processor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    when,
)

from remitflow import policy
from remitflow.functions.identifiers import ach_batch_id
from remitflow.functions.money import coalesce_to_zero, total
from remitflow.operators.keyed import skew_safe_join, prefilter_by_keys
from remitflow.schemas import AMOUNT, DATE, PAYMENTS, STRING

# Join keys that identify a payment attempt across responses, records and payments.
ATTEMPT_KEYS = ["claim_id", "payment_batch_date"]
# Columns that a response can update.
STATE_COLUMNS = ["payment_status", "settlement_date", "rejection_reason"]

# Subject line of the notification sent to finance.
_SUBJECT_TEMPLATE = "Claims Payment Batch Complete — %s (%d claims)"


def with_batch_id(claims: DataFrame, run_id: str) -> DataFrame:
    """Add `ach_batch_id`, derived from each claim's `batch_date` and the run ID."""
    return claims.withColumn(
        "ach_batch_id", ach_batch_id(col("batch_date"), lit(run_id))
    )


def submission_rows(batch: DataFrame) -> DataFrame:
    """Convert a priced batch to the payments table schema, dropping bank details."""
    return mark_submitted(batch).select(*PAYMENTS.names)


def mark_submitted(batch: DataFrame) -> DataFrame:
    """Add the `payment_batch_date` and `STATE` of claims that have just been sent."""
    return batch.withColumns(
        {
            "payment_batch_date": col("batch_date"),
            "payment_status": lit(policy.SUBMITTED),
            "settlement_date": lit(None).cast(DATE),
            "rejection_reason": lit(None).cast(STRING),
        }
    )


def keyed_by_attempt(responses: DataFrame) -> DataFrame:
    """Rename `batch_date` to `payment_batch_date` so that responses can be joined on `ATTEMPT_KEYS`."""
    return responses.withColumnRenamed("batch_date", "payment_batch_date")


def apply_responses(payments: DataFrame, responses: DataFrame) -> DataFrame:
    """Update each payment with its latest confirmation, then its latest rejection.

    A confirmation overwrites the settlement date, even with null, and a rejection sets the reason.
    A rejection always takes precedence for the status, so the update is idempotent and independent
    of arrival order.
    """
    response = struct(
        "received_at", "file_id", "position", "settlement_date", "rejection_code"
    )
    latest_responses = (
        keyed_by_attempt(responses)
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            F.max(when(~col("is_rejection"), response)).alias("confirmation"),
            F.max(when(col("is_rejection"), response)).alias("rejection"),
        )
    )
    is_confirmed = col("confirmation").isNotNull()
    is_rejected = col("rejection").isNotNull()
    changes = {
        "payment_status": when(is_rejected, policy.REJECTED).when(
            is_confirmed, policy.SETTLED
        ),
        "settlement_date": when(is_confirmed, col("confirmation.settlement_date")),
        "rejection_reason": when(is_rejected, col("rejection.rejection_code")),
    }
    updated_columns = {
        name: change.otherwise(col(name)) for name, change in changes.items()
    }
    return (
        payments.join(latest_responses, ATTEMPT_KEYS, "left")
        .withColumns(updated_columns)
        .select(*payments.columns)
    )


def compute_state_changes(
    new_responses: DataFrame, response_log: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the `before` and `after` state and the `manual_reviews` count for each attempt in `new_responses`.

    `response_log` holds all responses to date, including the new ones. Only affected attempts are recomputed.
    Both states are structs of `STATE_COLUMNS`, or null if there is no matching payment.
    """
    attempts = (
        keyed_by_attempt(new_responses)
        .groupBy(*ATTEMPT_KEYS)
        .agg(count_if(_needs_manual_review()).alias("manual_reviews"))
    )
    affected_payments, responses = (
        prefilter_by_keys(df, new_responses, ["claim_id"])
        for df in (payments, response_log)
    )
    updated_payments = apply_responses(
        affected_payments.withColumn("before", struct(*STATE_COLUMNS)), responses
    )
    return attempts.join(
        updated_payments.select(
            *ATTEMPT_KEYS, "before", struct(*STATE_COLUMNS).alias("after")
        ),
        ATTEMPT_KEYS,
        "left",
    )


def with_states(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Update `payments` with the `after` state of each attempt in `changes`."""
    after = col("after")
    updated_columns = {
        name: when(after.isNull(), col(name)).otherwise(after[name])
        for name in STATE_COLUMNS
    }
    return (
        payments.join(changes.select(*ATTEMPT_KEYS, after), ATTEMPT_KEYS, "left")
        .withColumns(updated_columns)
        .drop("after")
    )


def _needs_manual_review() -> Column:
    return col("rejection_code").isin(*policy.MANUAL_REJECTION_CODES)


def manual_review_queue(rejections: DataFrame, payments: DataFrame) -> DataFrame:
    """Return rejections whose codes require manual review, joined to the matching payment if there is one."""
    manual_rejections = keyed_by_attempt(rejections.where(_needs_manual_review()))
    return skew_safe_join(
        manual_rejections,
        payments.select(*ATTEMPT_KEYS, "provider_npi", AMOUNT),
        ATTEMPT_KEYS,
    ).select(
        "file_id",
        "position",
        col("payment_batch_date").alias("batch_date"),
        "claim_id",
        "rejection_code",
        "provider_npi",
        AMOUNT,
    )


def build_batch_summaries(runs: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the finance summary for each run's `batch_date`, including runs that recorded no payments."""
    batch_totals = payments.groupBy(col("payment_batch_date").alias("batch_date")).agg(
        F.max("ach_batch_id").alias("ach_batch_id"),
        count("*").alias("claim_count"),
        count_distinct("provider_npi").alias("provider_count"),
        total(AMOUNT).alias("total_amount"),
    )
    return (
        runs.select("batch_date")
        .join(batch_totals, "batch_date", "left")
        .fillna({"ach_batch_id": "N/A"})
        .withColumns(coalesce_to_zero("claim_count", "provider_count", "total_amount"))
        .withColumn(
            "subject",
            format_string(
                _SUBJECT_TEMPLATE, col("batch_date").cast(STRING), "claim_count"
            ),
        )
    )
