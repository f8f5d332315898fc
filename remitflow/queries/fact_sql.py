"""DuckDB reference SQL for the payment fact queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    IS_CURRENT_RECORD,
    LATEST_GL_STATUSES,
    LATEST_VERSIONS,
)

_PAYMENT_ID = "md5(claim_id || '-' || payment_batch_date) AS payment_id"


def _fact_sql(versions: str, records: str, gl_statuses: str, load_time: str) -> str:
    return f"""
    SELECT {_PAYMENT_ID}, claim_id, member_id, provider_npi, {AMOUNT}, adjudication_decision, payment_batch_date,
           ach_batch_id, payment_status, settlement_date, rejection_reason, gl_reconciliation_status, gl_posting_date,
           variance_amount_usd, TIMESTAMP '{load_time}' AS _loaded_at
    FROM {versions} JOIN {records} USING (claim_id) LEFT JOIN {gl_statuses} USING (claim_id, ach_batch_id)"""


def _incremental_loads_sql(load_times: list[str], lookback_days: int) -> str:
    ctes = [f"stored_0 AS ({PAYMENT_FACT} LIMIT 0)"]
    for i, load_time in enumerate(load_times):
        lower_bound = (
            f"(SELECT max(payment_batch_date) - {lookback_days} FROM stored_{i})"
        )
        records = f"""(
            FROM payment_records WHERE recorded_at < TIMESTAMP '{load_time}'
            AND coalesce(payment_batch_date > {lower_bound}, true)
            QUALIFY {IS_CURRENT_RECORD})"""
        ctes.append(
            f"load_{i} AS ({_fact_sql(LATEST_VERSIONS, records, LATEST_GL_STATUSES, load_time)})"
        )
        unchanged_rows = f"FROM stored_{i} ANTI JOIN load_{i} USING (payment_id)"
        ctes.append(f"stored_{i + 1} AS (FROM load_{i} UNION ALL {unchanged_rows})")
    return f"WITH {', '.join(ctes)} SELECT * FROM stored_{len(load_times)}"


PAYMENT_FACT = _fact_sql(
    "adjudications", "payment_records", "gl_claim_status", "2024-04-15"
)
PAYMENT_FACT_BUILD = PAYMENT_FACT

PAYMENT_FACT_INCREMENTAL = _incremental_loads_sql(
    ["2024-03-01", "2024-04-15"], lookback_days=0
)
PAYMENT_FACT_LOOKBACK = _incremental_loads_sql(
    ["2024-02-15", "2024-03-15", "2024-04-15"], lookback_days=14
)
UPSERT_PAYMENT_FACT = _incremental_loads_sql(["2024-04-15"], lookback_days=0)

CLAIMS_WITH_PAYMENTS = (
    "SELECT * FROM payment_records JOIN adjudications USING (claim_id)"
)

ATTACH_GL_STATUS = "SELECT * FROM payment_records LEFT JOIN gl_claim_status USING (claim_id, ach_batch_id)"

PAYMENT_ID = f"SELECT *, {_PAYMENT_ID} FROM payment_records"

AUDIT_COLUMNS = "SELECT *, TIMESTAMP '2024-04-15' AS _loaded_at FROM payment_records"

INCREMENTAL_BATCHES = """
SELECT * FROM payment_records WHERE recorded_at < TIMESTAMP '2024-04-15' AND payment_batch_date > DATE '2024-02-29'
"""
