"""Build the payment fact table from adjudications, payment records and general ledger (GL) statuses."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from remitflow.functions.dates import utc_literal
from remitflow.functions.identifiers import payment_id
from remitflow.operators.keyed import latest_per_key, prefilter_by_bitmap, union_by_name
from remitflow.operators.ordered import find_large_groups
from remitflow.operators.payments import ATTEMPT_KEYS
from remitflow.operators.versions import newest_versions
from remitflow.schemas import PAYMENT_FACT

RECORD_STATE_COLUMNS = (
    "ach_batch_id",
    "payment_status",
    "settlement_date",
    "rejection_reason",
)
GL_STATUS_KEYS = ["claim_id", "ach_batch_id"]
# Allows tables co-partitioned by claim to be joined on `GL_STATUS_KEYS` without another shuffle.
CO_PARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each claim and batch date."""
    return latest_per_key(records, ATTEMPT_KEYS, "recorded_at", RECORD_STATE_COLUMNS)


def get_latest_gl_statuses(gl_statuses: DataFrame) -> DataFrame:
    """Return the most recently posted GL status for each claim and batch."""
    return latest_per_key(
        gl_statuses,
        GL_STATUS_KEYS,
        "gl_posting_date",
        ["gl_reconciliation_status", "variance_amount_usd"],
    )


def join_gl_statuses(df: DataFrame, gl_statuses: DataFrame) -> DataFrame:
    """Left join GL statuses on claim and batch. Null batch ids never match."""
    return df.join(gl_statuses, GL_STATUS_KEYS, "left").select(
        *df.columns, *gl_statuses.drop(*GL_STATUS_KEYS).columns
    )


def join_claim_versions(records: DataFrame, adjudications: DataFrame) -> DataFrame:
    """Join payment records to the given claim versions, dropping records with no matching claim."""
    return records.join(adjudications, "claim_id")


def with_payment_id(df: DataFrame) -> DataFrame:
    """Add the fact table key, `payment_id`."""
    return df.withColumn(
        "payment_id", payment_id(col("claim_id"), col("payment_batch_date"))
    )


def with_loaded_at(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add `_loaded_at`. The timestamp is passed in so that rerunning a load writes identical rows."""
    return df.withColumn("_loaded_at", utc_literal(loaded_at))


def build_full_fact(
    adjudications: DataFrame,
    records: DataFrame,
    gl_statuses: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build a fact row per combination of claim version, payment record and GL status. `payment_id` may repeat."""
    joined = with_payment_id(
        join_claim_versions(join_gl_statuses(records, gl_statuses), adjudications)
    )
    return with_loaded_at(joined, loaded_at).select(*PAYMENT_FACT.names)


def build_current_fact(
    adjudications: DataFrame,
    records: DataFrame,
    gl_statuses: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build one fact row per `payment_id` from the latest claim version, payment record and GL status.

    A load touches only a subset of claims, so versions and GL statuses are prefiltered during the scan.
    With `CO_PARTITION_JOIN_CONF`, shuffling each table once by claim covers all windows and joins. If any claim
    is too large for one task, each step shuffles separately instead, dropping superseded rows map-side.
    """
    claim_ids = union_by_name(
        *(df.select("claim_id") for df in (adjudications, records, gl_statuses))
    )
    adjudications, gl_statuses = (
        prefilter_by_bitmap(df, records, ["claim_id"])
        for df in (adjudications, gl_statuses)
    )
    if find_large_groups(claim_ids, ["claim_id"]) == []:
        adjudications, records, gl_statuses = (
            df.repartition("claim_id") for df in (adjudications, records, gl_statuses)
        )
    return build_full_fact(
        newest_versions(adjudications),
        get_latest_records(records),
        get_latest_gl_statuses(gl_statuses),
        loaded_at,
    )


def select_incremental_records(
    records: DataFrame,
    as_of: datetime,
    newest_stored: date | None,
    lookback_days: int = 0,
) -> DataFrame:
    """Select rows recorded before `as_of` whose batch date is after the `newest_stored` watermark, if any.

    `lookback_days` moves the watermark back to pick up late-arriving records and corrections.
    """
    visible = records.where(col("recorded_at") < utc_literal(as_of))
    if newest_stored is None:
        return visible
    return visible.where(
        col("payment_batch_date") > newest_stored - timedelta(days=lookback_days)
    )
