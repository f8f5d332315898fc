"""Jobs that run data quality checks on input feeds and save the results."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.analytics import replay
from remitflow.operators import selection, validation
from remitflow.plans.store import Store
from remitflow.sources.tables import Inputs

log = logging.getLogger(__name__)


def check_adjudications(store: Store, adjudications: DataFrame) -> DataFrame:
    """Quarantine invalid rows, save violation counts per rule, and return the counts per claim."""
    invalid_df = store.save(
        "quarantine/adjudications", validation.find_invalid_adjudications(adjudications)
    )
    violations = validation.count_violations_per_claim(invalid_df)
    per_rule = violations.groupBy("rule").agg(
        F.count("*").alias("claim_count"), F.sum("row_count").alias("row_count")
    )
    store.save("checks/adjudication_rules", per_rule)
    return violations


def check_accounts(store: Store, accounts: DataFrame) -> DataFrame:
    """Save valid and invalid bank accounts to separate tables, and return their union."""
    checked_df = validation.with_account_checks(accounts)
    valid_df = store.save(
        "sound_accounts", checked_df.where(validation.is_valid_account())
    )
    invalid_df = store.save(
        "quarantine/accounts", checked_df.where(~validation.is_valid_account())
    )
    return valid_df.unionByName(invalid_df)


def check_staged_batch(store: Store, inputs: Inputs, batch_date: date) -> DataFrame:
    """Return the duplicate claims in the staged batch, and save whether the batch can be sent as is."""
    dup_df = selection.staged_duplicates(
        inputs.adjudications, inputs.provider_accounts, inputs.payments, batch_date
    )
    duplicates = store.save(f"checks/staged_duplicates/{batch_date}", dup_df)
    summary = duplicates.agg(
        F.count("*").alias("duplicate_claims"), (F.count("*") == 0).alias("may_be_sent")
    )
    count, may_be_sent = store.save(
        f"checks/staged_verdict/{batch_date}", summary
    ).first()
    if not may_be_sent:
        log.warning(
            "the rows staged for %s must not be sent as they are: %d claims repeat",
            batch_date,
            count,
        )
    return duplicates


def check_history(store: Store, inputs: Inputs) -> DataFrame:
    """Replay all past runs, then save and return the comparison with actual payments. Also save totals per outcome."""
    replayed = replay.replay_batches(
        inputs.adjudications, inputs.provider_accounts, inputs.batch_runs
    )
    comparison = store.save(
        "checks/replay/claims", replay.compare_with_payments(replayed, inputs.payments)
    )
    store.save("checks/replay/outcomes", replay.summarize_outcomes(comparison))
    return comparison
