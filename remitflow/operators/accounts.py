"""Select one bank account per provider.

Account rows may be duplicated or conflicting. Deduplicating them before a join prevents a
provider's claims from fanning out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from remitflow.functions.banking import ROUTING_LENGTH
from remitflow.functions.findings import first_matching_check
from remitflow.operators.keyed import (
    first_per_key,
    skew_safe_join,
    ascending_nulls_last,
)

ROUTING = "provider_routing_number"
ACCOUNT = "provider_account_number"


def filter_accounts_with_provider(accounts: DataFrame) -> DataFrame:
    """Return accounts with a non-null `provider_npi`."""
    return accounts.where(col("provider_npi").isNotNull())


def bank_details_error(routing: Column, account: Column) -> Column:
    """Return an error code if the bank details cannot be written to an ACH file, otherwise null."""
    return first_matching_check(
        {
            "MISSING_ACCOUNT": account.isNull(),
            "MISSING_ROUTING": routing.isNull(),
            "SHORT_ROUTING": length(routing) < ROUTING_LENGTH,
        }
    )


def filter_usable_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts whose bank details can be written to an ACH file."""
    return accounts.where(
        bank_details_error(col("routing_number"), col("account_number")).isNull()
    )


def select_payout_accounts(accounts: DataFrame) -> DataFrame:
    """Select each provider's payout account by lowest routing number, then lowest account number."""
    return first_per_key(
        filter_accounts_with_provider(accounts),
        ["provider_npi"],
        ascending_nulls_last(["routing_number", "account_number"]),
    )


def attach_bank_details(
    df: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the provider's payout routing and account numbers. By default, rows with no account are dropped."""
    details = select_payout_accounts(accounts).withColumnsRenamed(
        {"routing_number": ROUTING, "account_number": ACCOUNT}
    )
    return skew_safe_join(df, details, ["provider_npi"], how)


def attach_bank(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the provider's lowest `routing_number` (nullable), which identifies its bank in reports."""
    banks = (
        filter_accounts_with_provider(accounts)
        .groupBy("provider_npi")
        .agg(F.min("routing_number").alias("routing_number"))
    )
    return skew_safe_join(df, banks, ["provider_npi"])
