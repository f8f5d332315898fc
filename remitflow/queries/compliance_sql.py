"""DuckDB reference SQL for the compliance queries."""

from remitflow.queries.common_sql import AMOUNT, sum_dollars, weekdays_after


def _to_eastern_time(timestamp: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {timestamp}))"


def _business_day_after(day: str, offset: int) -> str:
    return f"{weekdays_after(day, f'{day} + 7')}[{offset}]"


SUBMISSION_CUTOFF = f"""
WITH sent AS (
    SELECT batch_date, {_to_eastern_time("submitted_at")} AS submitted_eastern, submitted_eastern::DATE AS day,
           hour(submitted_eastern) >= 17 AS is_late
    FROM batch_runs WHERE submitted_at IS NOT NULL
)
SELECT s.*, count(claim_id) AS delayed_claims, {sum_dollars(AMOUNT)} AS delayed_amount
FROM (SELECT * EXCLUDE day, CASE WHEN isodow(day) <= 5 AND NOT is_late THEN day
                                 ELSE {_business_day_after("day", 1)} END AS processing_date FROM sent) s
LEFT JOIN payments ON payment_batch_date = batch_date AND processing_date > batch_date GROUP BY ALL
"""

SLA_BREACHES = f"""
SELECT *, (coalesce(done_date, DATE '2024-04-01') - due_date)::INT AS days_late FROM (
    SELECT 'SETTLEMENT' AS kind, payment_batch_date AS batch_date, claim_id, provider_npi, due_date,
           CASE WHEN payment_status = 'SETTLED' THEN settlement_date END AS done_date
    FROM (SELECT *, {_business_day_after("payment_batch_date", 2)} AS due_date FROM payments)
    WHERE (payment_status = 'SETTLED' AND settlement_date > due_date)
       OR (payment_status = 'SUBMITTED' AND due_date < DATE '2024-04-01')
    UNION ALL
    SELECT 'RECONCILIATION', batch_date, NULL, NULL, due_date, {_to_eastern_time("reconciled_at")}::DATE
    FROM (SELECT *, {_business_day_after("batch_date", 1)} AS due_date FROM batch_runs)
    WHERE {_to_eastern_time("coalesce(reconciled_at, TIMESTAMP '2024-04-01 12:00:00')")} > due_date + INTERVAL 9 HOUR
)
"""

RETENTION_STATUS = """
SELECT claim_id, payment_batch_date, (payment_batch_date + INTERVAL 7 YEAR)::DATE AS keep_until,
       keep_until < DATE '2031-02-28' AS expired, (keep_until - DATE '2031-02-28')::INT AS days_left
FROM payments
"""

MONETARY_UNIT_SAMPLE = f"""
WITH laid_out AS (
    SELECT claim_id, payment_batch_date, provider_npi, {AMOUNT},
           (sum({AMOUNT}) OVER (ORDER BY payment_batch_date, claim_id))::DECIMAL(28, 2) AS running_total
    FROM payments WHERE {AMOUNT} > 0
), points AS (
    SELECT 12345.67 + 25000 * unnest(generate_series(0, (max(running_total) / 25000)::BIGINT)) AS point FROM laid_out
)
SELECT l.*, count(*) AS hits
FROM laid_out l JOIN points ON point > running_total - {AMOUNT} AND point <= running_total GROUP BY ALL
"""
