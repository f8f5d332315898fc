"""DuckDB SQL for the expected results of the response queries."""

from itertools import pairwise, starmap

from remitflow.queries.common_sql import (
    AMOUNT,
    IS_CURRENT_RECORD,
    IS_ACTIVE,
    RESPONSES,
    age_band,
    answered,
    weekdays_after,
)

READ_CONFIRMATIONS = f"SELECT * EXCLUDE (is_rejection, rejection_code) FROM {RESPONSES} WHERE NOT is_rejection"

READ_REJECTIONS = f"SELECT * EXCLUDE (is_rejection, settlement_date) FROM {RESPONSES} WHERE is_rejection"

JSON_FIELD_DEFAULTS = f"SELECT * FROM {RESPONSES}"

APPLY_RESPONSES = f"SELECT * FROM {answered()}"
APPLY_CONFIRMATIONS = f"SELECT * FROM {answered(kinds='NOT is_rejection')}"
APPLY_REJECTIONS = f"SELECT * FROM {answered(kinds='is_rejection')}"

MANUAL_REVIEW_QUEUE = f"""
SELECT file_id, position, batch_date, r.claim_id, rejection_code, provider_npi, {AMOUNT}
FROM {RESPONSES} r LEFT JOIN payments p ON p.claim_id = r.claim_id AND payment_batch_date = batch_date
WHERE rejection_code IN ('REJ-77', 'REJ-82')
"""

MANUAL_REVIEW_AGING = f"""
WITH known AS (
    SELECT * FROM payment_records WHERE recorded_at < TIMESTAMP '2024-04-15' QUALIFY {IS_CURRENT_RECORD}
), cases AS (
    SELECT claim_id, batch_date AS payment_batch_date, min(received_at) AS opened_at, count(*) AS rejections
    FROM {RESPONSES} WHERE rejection_code IN ('REJ-77', 'REJ-82') AND received_at < TIMESTAMP '2024-04-15' GROUP BY ALL
), states AS (
    SELECT c.*, provider_npi, {AMOUNT},
           CASE WHEN EXISTS (FROM known k WHERE k.claim_id = c.claim_id AND k.{IS_ACTIVE}
                             AND k.payment_batch_date > c.payment_batch_date) THEN 'PAID_AGAIN'
                WHEN p.claim_id IS NULL THEN 'NO_PAYMENT' ELSE 'OPEN' END AS state
    FROM cases c LEFT JOIN payments p USING (claim_id, payment_batch_date)
)
SELECT *, CASE WHEN state <> 'PAID_AGAIN' THEN (DATE '2024-04-15' - opened_at::DATE)::INT END AS days_open,
       CASE WHEN days_open IS NOT NULL THEN {age_band("days_open")} END AS age_band
FROM states
"""


def _build_sweep_sql(since: str, clock: str) -> str:
    before_sql, after_sql = (
        answered(kinds=f"received_at < TIMESTAMP '{cutoff}'")
        for cutoff in (since, clock)
    )
    return f"""
    SELECT TIMESTAMP '{clock}' AS swept_at, batch_date, claim_id, status_before, status_after, settlement_date,
           rejection_reason, coalesce(reviews, 0) AS manual_reviews
    FROM (SELECT a.payment_batch_date AS batch_date, claim_id, b.payment_status AS status_before,
                 a.payment_status AS status_after, a.settlement_date, a.rejection_reason,
                 a IS DISTINCT FROM b AS changed
          FROM {before_sql} b JOIN {after_sql} a USING (claim_id))
    FULL JOIN (SELECT batch_date, claim_id, count(*) AS reviews FROM {RESPONSES}
               WHERE rejection_code IN ('REJ-77', 'REJ-82')
               AND received_at >= TIMESTAMP '{since}' AND received_at < TIMESTAMP '{clock}' GROUP BY ALL)
    USING (batch_date, claim_id) WHERE changed OR reviews > 0"""


RESPONSE_SWEEP = " UNION ALL ".join(
    starmap(
        _build_sweep_sql,
        pairwise(["-infinity", "2024-03-01", "2024-03-27", "2024-04-15"]),
    )
)

RESPONSE_EXCEPTIONS = f"""
SELECT batch_date, claim_id,
       CASE WHEN payment_batch_date IS NULL THEN 'UNKNOWN_CLAIM'
            WHEN payment_batch_date <> batch_date THEN 'WRONG_BATCH'
            WHEN confirmations > 0 AND rejections > 0 THEN 'CONFLICTING'
            WHEN confirmations > 1 OR rejections > 1 THEN 'REPEATED' END AS issue,
       confirmations, rejections, payment_batch_date
FROM (SELECT batch_date, claim_id, count(*) FILTER (NOT is_rejection) AS confirmations,
             count(*) FILTER (is_rejection) AS rejections FROM {RESPONSES} GROUP BY ALL)
LEFT JOIN payments USING (claim_id) WHERE issue IS NOT NULL
"""

UNANSWERED_PAYMENTS = f"""
SELECT p.claim_id, provider_npi, payment_batch_date, {AMOUNT},
       CASE WHEN count(file_id) > 0 THEN 'NOT_APPLIED' ELSE 'NO_RESPONSE' END AS cause,
       min(received_at) AS first_response_at,
       len({weekdays_after("payment_batch_date", "DATE '2024-04-01'")})::INT AS business_days_open
FROM payments p LEFT JOIN {RESPONSES} r
ON p.claim_id = r.claim_id AND payment_batch_date = batch_date AND received_at < TIMESTAMP '2024-04-01'
WHERE payment_status = 'SUBMITTED' GROUP BY 1, 2, 3, 4
"""

RESPONSE_FILE_ARRIVALS = """
SELECT batch_date, confirmation_key, rejection_key,
       count(DISTINCT file_id) FILTER (file_key = confirmation_key) AS confirmation_files,
       count(DISTINCT file_id) FILTER (file_key = rejection_key) AS rejection_files,
       count(DISTINCT file_id) FILTER (received_at > deadline) AS late_files,
       min(received_at) FILTER (file_key = confirmation_key) AS first_confirmation_at,
       CASE WHEN first_confirmation_at IS NULL THEN 'MISSING' WHEN first_confirmation_at > deadline THEN 'LATE'
            ELSE 'ON_TIME' END AS outcome
FROM (SELECT batch_date, submitted_at + INTERVAL 12 HOUR AS deadline,
             strftime(batch_date, 'confirmations/%Y-%m-%d/ACH_%Y%m%d_CONFIRM.json') AS confirmation_key,
             strftime(batch_date, 'rejections/%Y-%m-%d/ACH_%Y%m%d_REJECT.json') AS rejection_key
      FROM batch_runs WHERE submitted_at IS NOT NULL)
LEFT JOIN response_files ON file_key IN (confirmation_key, rejection_key)
GROUP BY batch_date, confirmation_key, rejection_key, deadline
"""
