"""Checks of the incoming feeds and of a batch about to be sent. They report; they change nothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    substring,
    trim,
    upper,
    when,
)

from remitflow import policy
from remitflow.functions import banking
from remitflow.functions.ach_records import ENTRY_CENTS_WIDTH
from remitflow.functions.findings import all_matching_checks, first_matching_check
from remitflow.functions.states import is_payable
from remitflow.operators.accounts import filter_accounts_with_provider
from remitflow.operators.keyed import skew_safe_join, repeated_keys
from remitflow.schemas import ADJUDICATIONS, AMOUNT, PROVIDER_ACCOUNTS
from remitflow.sources.ledger import decode_pages

_REPEATED_ROW = "REPEATED_ROW"


def find_invalid_adjudications(adjudications: DataFrame) -> DataFrame:
    """Each distinct row of the claim feed that breaks a rule, with its `copies` and its `rules`."""
    moment = ["claim_id", "adjudicated_at"]
    versions = adjudications.groupBy(*ADJUDICATIONS.names).agg(
        count("*").alias("copies")
    )
    # Reading `copies` here too keeps both uses of `versions` alike, so that they share one shuffle.
    is_timed_version = col("adjudicated_at").isNotNull() & (col("copies") > 0)
    ties = (
        versions.groupBy(*moment)
        .agg(count_if(is_timed_version).alias("tied"))
        .where(col("tied") > 1)
    )
    rules = _adjudication_rules()
    faulty = skew_safe_join(versions, ties, moment).where(
        first_matching_check(rules).isNotNull()
    )
    return faulty.withColumn("rules", all_matching_checks(rules)).drop("tied")


def _adjudication_rules() -> dict[str, Column]:
    npi = col("provider_npi")
    decision = col("adjudication_decision")
    amount = col(AMOUNT)
    return {
        "MISSING_MEMBER": col("member_id").isNull(),
        "MISSING_PROVIDER": npi.isNull(),
        "MISSING_TIME": col("adjudicated_at").isNull(),
        "BAD_NPI": npi.isNotNull() & ~banking.is_valid_npi(npi),
        "MISSING_DECISION": decision.isNull() | (decision == ""),
        "MISSPELLED_DECISION": ~is_payable()
        & upper(trim(decision)).isin(*policy.PAYABLE_DECISIONS),
        "MISSING_AMOUNT": is_payable() & amount.isNull(),
        "NEGATIVE_AMOUNT": is_payable() & (amount < 0),
        _REPEATED_ROW: col("copies") > 1,
        "TIED_VERSIONS": col("tied").isNotNull(),
    }


def count_violations_per_claim(faulty: DataFrame) -> DataFrame:
    """How many rows of each claim break each rule.

    Every copy counts, except that repeats count only beyond the first and ties count once.
    """
    rule, copies = col("rule"), col("copies")
    weight = (
        when(rule == _REPEATED_ROW, copies - 1)
        .when(rule == "TIED_VERSIONS", 1)
        .otherwise(copies)
    )
    breaches = faulty.select("claim_id", "copies", explode("rules").alias("rule"))
    return breaches.groupBy("claim_id", "rule").agg(F.sum(weight).alias("row_count"))


def find_providers_with_conflicting_accounts(accounts: DataFrame) -> DataFrame:
    """The providers with several distinct account rows, marked `conflicting`."""
    several = repeated_keys(
        filter_accounts_with_provider(accounts).distinct(), "provider_npi"
    )
    return several.select("provider_npi", lit(True).alias("conflicting"))


def with_account_checks(accounts: DataFrame) -> DataFrame:
    """Each distinct account row with its number of copies and a flag for every check."""
    distinct = accounts.groupBy(*PROVIDER_ACCOUNTS.names).agg(
        count("*").alias("copies")
    )
    flagged = distinct.withColumns(
        {
            "npi_ok": banking.is_valid_npi(col("provider_npi")),
            "routing_ok": banking.is_valid_routing(col("routing_number")),
            "account_ok": banking.is_valid_account(col("account_number")),
        }
    )
    return skew_safe_join(
        flagged, find_providers_with_conflicting_accounts(accounts), ["provider_npi"]
    ).fillna({"conflicting": False})


def is_valid_account() -> Column:
    """Whether a row of `checked_accounts` passed every check."""
    return col("npi_ok") & col("routing_ok") & col("account_ok") & ~col("conflicting")


def find_preflight_issues(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per provider total and reason why a bank would refuse it or its line would break the layout."""
    amount = col("total_amount")
    account = col("account_number")
    issues = {
        "NEGATIVE_TOTAL": amount < 0,
        "ZERO_TOTAL": amount == 0,
        "AMOUNT_TOO_WIDE": amount * 100 >= 10**ENTRY_CENTS_WIDTH,
        "ACCOUNT_TOO_LONG": length(account) > banking.ACCOUNT_WIDTH,
        "BAD_ACCOUNT": ~banking.has_valid_account_characters(account),
        "BAD_ROUTING": ~banking.is_valid_routing(
            substring("routing_number", 1, banking.ROUTING_LENGTH)
        ),
        "AMBIGUOUS_ACCOUNT": col("conflicting"),
    }
    return transfers.join(
        find_providers_with_conflicting_accounts(accounts), "provider_npi", "left"
    ).select(
        "provider_npi",
        explode(all_matching_checks(issues)).alias("issue"),
        "claim_count",
        "total_amount",
    )


def check_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per ledger fetch: pages lost or unreadable, and whether it ran to its announced end."""
    page_no = col("page_no")
    has_more = col("has_more")
    last = col("last_page_no")
    fetches = (
        decode_pages(pages)
        .groupBy("fetch_id")
        .agg(
            F.min("request_date").alias("request_date"),
            count("*").alias("page_count"),
            F.max(page_no).alias("last_page_no"),
            (
                greatest(F.max(page_no), lit(0))
                - count_distinct(when(page_no >= 1, page_no))
            ).alias("missing_pages"),
            count_if(col("items").isNull()).alias("bad_pages"),
            coalesce(F.sum(array_size("items")), lit(0)).alias("line_count"),
            F.min(when(~has_more, page_no)).alias("first_final_page"),
            F.max(when(has_more, page_no)).alias("last_continued_page"),
        )
    )
    ends_as_announced = col("first_final_page").eqNullSafe(last) & ~col(
        "last_continued_page"
    ).eqNullSafe(last)
    is_complete = (
        (col("missing_pages") == 0) & (col("bad_pages") == 0) & ends_as_announced
    )
    return fetches.withColumn("is_complete", is_complete).drop(
        "first_final_page", "last_continued_page"
    )


def build_refetch_plan(
    fetches: DataFrame, requests_per_minute: int = policy.LEDGER_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Per date with incomplete fetches: the least that repeating them costs at the ledger's request limit."""
    is_incomplete = ~col("is_complete")
    requests = F.sum(when(is_incomplete, greatest("last_page_no", lit(1))))
    return (
        fetches.groupBy("request_date")
        .agg(
            count("*").alias("fetch_count"),
            count_if(is_incomplete).alias("incomplete_fetches"),
            F.sum(col("missing_pages") + col("bad_pages")).alias("lost_pages"),
            requests.alias("requests"),
            ceil(requests / requests_per_minute).alias("minutes"),
        )
        .where(col("incomplete_fetches") > 0)
    )
