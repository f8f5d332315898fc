"""Audits of payments against other payments, the batch record feed and processor responses."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from remitflow import policy
from remitflow.functions.dates import (
    age_band,
    as_utc,
    business_days_between,
    utc_literal,
)
from remitflow.functions.findings import all_matching_checks, first_matching_check
from remitflow.functions.money import round_half_even
from remitflow.functions.states import has_status, is_live, is_payable, is_returned
from remitflow.operators.accounts import ROUTING, attach_bank_details
from remitflow.operators.fact import RECORD_STATE_COLUMNS, get_latest_records
from remitflow.operators.ordered import with_window_columns
from remitflow.operators.payments import ATTEMPT_KEYS, keyed_by_attempt
from remitflow.operators.validation import with_account_checks
from remitflow.operators.versions import newest_versions
from remitflow.schemas import AMOUNT, DOLLAR_TOTAL

REISSUED = "REISSUED"


def find_double_paid_claims(records: DataFrame, payments: DataFrame) -> DataFrame:
    """Return claims that are live in multiple batches, with the overpaid amount. Reissues after a return don't count."""
    live_by_claim = get_latest_records(records).where(is_live()).groupBy("claim_id")
    duplicates = live_by_claim.agg(
        count("*").alias("live_batches"),
        F.min("payment_batch_date").alias("first_batch_date"),
        F.max("payment_batch_date").alias("last_batch_date"),
    ).where(col("live_batches") > 1)
    return duplicates.join(payments, "claim_id", "left").select(
        "claim_id",
        "provider_npi",
        "live_batches",
        "first_batch_date",
        "last_batch_date",
        (col(AMOUNT) * (col("live_batches") - 1))
        .cast(DOLLAR_TOTAL)
        .alias("excess_amount"),
    )


def find_suspected_duplicates(payments: DataFrame, within_days: int = 14) -> DataFrame:
    """Return live payments that repeat another claim's member, provider and amount within `within_days`.

    Each payment is compared only with the previous one, so a sequence of n payments yields n - 1 rows.
    """
    match_keys = ["member_id", "provider_npi", AMOUNT]
    order_by = ["payment_batch_date", "claim_id"]
    candidates = payments.where(
        is_live() & col("member_id").isNotNull() & (col(AMOUNT) > 0)
    )
    with_previous = with_window_columns(
        candidates.select(*match_keys, *order_by),
        match_keys,
        order_by,
        previous=order_by,
    )
    days_apart = datediff("payment_batch_date", "previous.payment_batch_date")
    return with_previous.where(days_apart <= within_days).select(
        "claim_id",
        col("previous.claim_id").alias("earlier_claim_id"),
        *match_keys,
        "payment_batch_date",
        days_apart.alias("days_apart"),
    )


def find_record_mismatches(payments: DataFrame, records: DataFrame) -> DataFrame:
    """Return all mismatches between the payments table and the fact table's latest source records."""
    payment_states = payments.select(
        *ATTEMPT_KEYS, struct(*RECORD_STATE_COLUMNS).alias("payment")
    )
    record_states = get_latest_records(records).select(
        *ATTEMPT_KEYS, struct(*RECORD_STATE_COLUMNS).alias("record")
    )
    payment = col("payment")
    record = col("record")
    changed_columns = all_matching_checks(
        {name: ~payment[name].eqNullSafe(record[name]) for name in RECORD_STATE_COLUMNS}
    )
    difference = first_matching_check(
        {
            "ONLY_IN_PAYMENTS": record.isNull(),
            "ONLY_IN_RECORDS": payment.isNull(),
            "CHANGED": lit(True),
        }
    )
    return (
        payment_states.join(record_states, ATTEMPT_KEYS, "full")
        .where(~payment.eqNullSafe(record))
        .select(
            *ATTEMPT_KEYS,
            difference.alias("difference"),
            when(difference == "CHANGED", array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
            payment["payment_status"].alias("payments_status"),
            record["payment_status"].alias("record_status"),
        )
    )


def reissue_candidates(
    payments: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Find returned payments with no later live attempt. The daily batch never selects them again."""
    returned = payments.where(is_returned() & (col(AMOUNT) > 0))
    attempts = get_latest_records(records).select(
        "claim_id",
        col("payment_batch_date").alias("attempt_date"),
        is_live().alias("attempt_is_live"),
    )
    is_later = col("attempt_date") > col("payment_batch_date")
    return (
        returned.join(attempts, "claim_id", "left")
        .groupBy(
            "claim_id", "provider_npi", AMOUNT, "payment_status", "rejection_reason"
        )
        .agg(
            count_if(is_later & col("attempt_is_live")).alias("live_attempts"),
            count_if(is_later).alias("later_attempts"),
            F.max(greatest("attempt_date", "payment_batch_date")).alias(
                "last_attempt_date"
            ),
        )
        .where(col("live_attempts") == 0)
        .drop("live_attempts")
        .withColumn("days_waiting", datediff(lit(as_of), "last_attempt_date"))
    )


def manual_review_aging(
    rejections: DataFrame, payments: DataFrame, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one case per attempt rejected for manual review before `as_of`, with its state and age.

    A case is closed, with a null age, once a later attempt for its claim is live.
    """
    cutoff = utc_literal(as_of)
    manual_rejections = rejections.where(
        col("rejection_code").isin(*policy.MANUAL_REJECTION_CODES)
    )
    cases = (
        keyed_by_attempt(manual_rejections.where(col("received_at") < cutoff))
        .groupBy(*ATTEMPT_KEYS)
        .agg(F.min("received_at").alias("opened_at"), count("*").alias("rejections"))
    )
    live_records = get_latest_records(records.where(col("recorded_at") < cutoff)).where(
        is_live()
    )
    last_live_dates = live_records.groupBy("claim_id").agg(
        F.max("payment_batch_date").alias("last_live_date")
    )
    is_closed = col("last_live_date") > col("payment_batch_date")
    state = (
        when(is_closed, "PAID_AGAIN")
        .when(col(AMOUNT).isNull(), "NO_PAYMENT")
        .otherwise("OPEN")
    )
    days_open = when(state != "PAID_AGAIN", datediff(cutoff, "opened_at"))
    return (
        cases.join(
            payments.select(*ATTEMPT_KEYS, "provider_npi", AMOUNT), ATTEMPT_KEYS, "left"
        )
        .join(last_live_dates, "claim_id", "left")
        .withColumns({"state": state, "days_open": days_open})
        .withColumn(
            "age_band", when(col("days_open").isNotNull(), age_band(col("days_open")))
        )
        .drop("last_live_date")
    )


def evaluate_reissue_candidates(
    candidates: DataFrame, adjudications: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add an `outcome` to rows from `reissue_candidates`, plus the amount and account for those to reissue.

    A claim is reissued only at its current amount, to the same provider, and to a valid account with no conflicts.
    """
    payable_claims = newest_versions(adjudications).where(
        is_payable() & (round_half_even(AMOUNT) > 0)
    )
    entitled_amounts = payable_claims.select(
        "claim_id", "provider_npi", round_half_even(AMOUNT).alias("entitled")
    )
    valid_accounts = (
        with_account_checks(accounts)
        .where("routing_ok AND account_ok AND NOT conflicting")
        .select(*accounts.columns)
    )
    outcome = first_matching_check(
        {
            "MANUAL_REVIEW": col("rejection_reason").isin(
                *policy.MANUAL_REJECTION_CODES
            ),
            "NOT_PAYABLE": col("entitled").isNull(),
            "BAD_ACCOUNT": col(ROUTING).isNull(),
            REISSUED: lit(True),
        }
    )
    enriched = attach_bank_details(
        candidates.join(entitled_amounts, ["claim_id", "provider_npi"], "left"),
        valid_accounts,
        "left",
    )
    return enriched.withColumns(
        {"outcome": outcome, AMOUNT: when(outcome == REISSUED, col("entitled"))}
    )


def response_exceptions(responses: DataFrame, payments: DataFrame) -> DataFrame:
    """Return responses that match no payment, reference the wrong batch, conflict or are duplicated."""
    counts = responses.groupBy("batch_date", "claim_id").agg(
        count_if(~col("is_rejection")).alias("confirmations"),
        count_if("is_rejection").alias("rejections"),
    )
    issue = first_matching_check(
        {
            "UNKNOWN_CLAIM": col("payment_batch_date").isNull(),
            "WRONG_BATCH": col("payment_batch_date") != col("batch_date"),
            "CONFLICTING": least("confirmations", "rejections") > 0,
            "REPEATED": greatest("confirmations", "rejections") > 1,
        }
    )
    return (
        counts.join(payments, "claim_id", "left")
        .select(
            "batch_date",
            "claim_id",
            issue.alias("issue"),
            "confirmations",
            "rejections",
            "payment_batch_date",
        )
        .dropna(subset="issue")
    )


def get_first_responses(responses: DataFrame) -> DataFrame:
    """Return the time of the first response (confirmation or rejection) for each claim and batch date."""
    return (
        keyed_by_attempt(responses)
        .groupBy(*ATTEMPT_KEYS)
        .agg(F.min("received_at").alias("first_response_at"))
    )


def find_unanswered_payments(
    payments: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return payments still in submitted status, labelled by whether the response was not applied or not received."""
    first_responses = get_first_responses(
        responses.where(col("received_at") < utc_literal(as_of))
    )
    days_open = business_days_between("payment_batch_date", lit(as_utc(as_of).date()))
    return (
        payments.where(has_status(policy.SUBMITTED))
        .join(first_responses, ATTEMPT_KEYS, "left")
        .select(
            "claim_id",
            "provider_npi",
            "payment_batch_date",
            AMOUNT,
            when(col("first_response_at").isNull(), "NO_RESPONSE")
            .otherwise("NOT_APPLIED")
            .alias("cause"),
            "first_response_at",
            greatest(days_open, lit(0)).alias("business_days_open"),
        )
    )
