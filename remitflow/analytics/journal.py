"""Build correcting journal entries that reconcile each payment's ledger postings to the amount paid."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
)

from remitflow import policy
from remitflow.analytics.ledger_matching import match_payments
from remitflow.functions.identifiers import named_claim
from remitflow.functions.money import ledger_total, total
from remitflow.functions.states import is_live
from remitflow.operators.keyed import skew_safe_join, union_by_name
from remitflow.operators.ordered import with_row_number
from remitflow.schemas import AMOUNT, DOLLARS, INT, LEDGER_VARIANCE
from remitflow.session import materialize

PAGE_SIZE = 500


def build_correction_lines(
    payments: DataFrame,
    gl_lines: DataFrame,
    tolerance: Decimal = policy.DEFAULT_VARIANCE_THRESHOLDS.review,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build one journal line, with a `page_no`, per claim and provider whose posting variance exceeds `tolerance`.

    Claim payment `gl_lines` are attributed to a payment by claim reference, falling back to an unreferenced line of
    equal amount. The expected posting is the payment amount under its own provider while it is live, and zero otherwise.
    """
    payments = materialize(payments.drop("member_id"))
    gl_lines = materialize(gl_lines)
    lines_with_claim_id = gl_lines.withColumn(
        "claim_id", named_claim(col("description"))
    ).dropna(subset="claim_id")
    reference_matches = skew_safe_join(
        lines_with_claim_id, payments.select("claim_id"), ["claim_id"], "left_semi"
    )
    amount_matches = gl_lines.join(
        match_payments(payments, gl_lines).where("match_type = 'AMOUNT'"),
        ["page_id", "position"],
    )
    grouped = union_by_name(payments, reference_matches, amount_matches).groupBy(
        "claim_id", "provider_npi"
    )
    totals = grouped.agg(
        total(AMOUNT, is_live(), DOLLARS).alias("due_amount"),
        ledger_total(col("entered_debit") - col("entered_credit")).alias(
            "posted_amount"
        ),
    )
    variance = (col("due_amount") - col("posted_amount")).cast(LEDGER_VARIANCE)
    entry_columns = {
        "entered_debit": greatest(variance, lit(0)),
        "entered_credit": greatest(-variance, lit(0)),
    }
    corrections = materialize(
        totals.where(F.abs(variance) > tolerance).withColumns(entry_columns)
    )
    numbered = with_row_number(
        corrections,
        [],
        ["claim_id", col("provider_npi").isNull(), "provider_npi"],
        "line_no",
    )
    return numbered.withColumn(
        "page_no", ceil(col("line_no") / page_size).cast(INT)
    ).drop("line_no")


def build_journal_pages(journal: DataFrame, accounting_date: date) -> DataFrame:
    """Group `build_correction_lines` output by `page_no` into the ledger's page format (`items` and `hasMore`)."""
    item = struct(
        lit(accounting_date.isoformat()).alias("accountingDate"),
        concat(lit(f"{policy.CLAIM_PAYMENT_PREFIX} "), "claim_id").alias("description"),
        col("provider_npi").alias("reference3"),
        col("entered_debit").alias("enteredDebit"),
        col("entered_credit").alias("enteredCredit"),
    )
    sorted_items = sort_array(
        collect_list(
            struct("claim_id", col("provider_npi").isNull(), item.alias("item"))
        )
    )
    has_more = col("page_no") < lit(journal.agg(F.max("page_no")).first()[0])
    return (
        journal.groupBy("page_no")
        .agg(sorted_items["item"].alias("items"))
        .withColumn("hasMore", has_more)
    )
