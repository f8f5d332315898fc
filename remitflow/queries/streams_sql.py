"""DuckDB SQL for the expected final tables of the streaming queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    BANKS,
    HALF_EVEN,
    IS_CURRENT_RECORD,
    IS_PAYABLE,
    RESPONSES,
    answered,
    sum_dollars,
    pending_batch_sql,
    variance_report_sql,
)

_TIMED_VERSIONS = (
    "(SELECT DISTINCT * FROM adjudications WHERE adjudicated_at IS NOT NULL)"
)

STREAM_ADJUDICATION_INTAKE = f"""
SELECT * FROM {_TIMED_VERSIONS} WHERE provider_npi IS NOT NULL AND NOT coalesce({IS_PAYABLE} AND {AMOUNT} IS NULL, false)
"""

STREAM_PENDING_CLAIMS = f"SELECT * FROM {pending_batch_sql('9999-12-31')}"

STREAM_HOURLY_LIABILITY = f"""
SELECT date_trunc('hour', adjudicated_at) AS hour_start, network_status, count(*) AS decision_count,
       count(*) FILTER ({IS_PAYABLE}) AS payable_count, {sum_dollars(HALF_EVEN, IS_PAYABLE)} AS payable_amount
FROM {_TIMED_VERSIONS} GROUP BY ALL
"""

STREAM_REPROCESSING_BURSTS = f"""
SELECT claim_id, min(adjudicated_at) AS first_at, max(adjudicated_at) AS last_at, count(*) AS version_count,
       count(*) FILTER ({IS_PAYABLE}) AS payable_count
FROM (SELECT *, count(*) FILTER (adjudicated_at >= before + INTERVAL 12 HOUR)
                OVER (PARTITION BY claim_id ORDER BY adjudicated_at) AS burst
      FROM (SELECT *, lag(adjudicated_at) OVER (PARTITION BY claim_id ORDER BY adjudicated_at) AS before
            FROM {_TIMED_VERSIONS}))
GROUP BY claim_id, burst HAVING count(*) >= 3
"""

STREAM_RESPONSES = f"SELECT * FROM {answered()}"

STREAM_CONFIRMATION_TIMEOUTS = f"""
SELECT p.claim_id, payment_batch_date, submitted_at + INTERVAL 12 HOUR AS deadline,
       min(received_at) AS first_response_at,
       CASE WHEN first_response_at IS NULL THEN 'UNANSWERED' ELSE 'ANSWERED_LATE' END AS outcome
FROM payments p JOIN batch_runs b ON b.batch_date = payment_batch_date AND submitted_at IS NOT NULL
LEFT JOIN {RESPONSES} r ON r.claim_id = p.claim_id AND r.batch_date = payment_batch_date
GROUP BY 1, 2, 3 HAVING first_response_at IS NULL OR first_response_at > deadline
"""

STREAM_REJECTION_ALERTS = f"""
SELECT period_start, routing_number, count(*) AS response_count, count(*) FILTER (is_rejection) AS rejection_count
FROM (SELECT routing_number, is_rejection,
             time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM {RESPONSES} r JOIN payments p ON r.claim_id = p.claim_id AND batch_date = payment_batch_date
      JOIN {BANKS} USING (provider_npi) WHERE routing_number IS NOT NULL)
GROUP BY 1, 2 HAVING rejection_count >= 2 AND rejection_count > 0.15 * response_count
"""

STREAM_GL_RECONCILIATION = (
    f"SELECT * EXCLUDE (claim_count, gl_line_count) FROM {variance_report_sql()}"
)

STREAM_PAYMENT_RECORDS = f"""
SELECT *, min(recorded_at) OVER (PARTITION BY claim_id, payment_batch_date) AS first_recorded_at
FROM payment_records QUALIFY {IS_CURRENT_RECORD}
"""
