"""DuckDB reference SQL for the disbursement queries."""

from remitflow.queries.audits_sql import LATE_ADJUDICATIONS, REISSUE_CANDIDATES
from remitflow.queries.bank_files_sql import (
    ACH_PREFLIGHT_CHECKS,
    entries_sql,
    file_lines_sql,
)
from remitflow.queries.claims_sql import DUPLICATE_CLAIMS, VALIDATE_PROVIDER_ACCOUNTS
from remitflow.queries.common_sql import (
    AMOUNT,
    CLAIM_LINES,
    HALF_EVEN,
    LATEST_VERSIONS,
    IS_PAYABLE,
    answered,
    sum_at_ledger_precision,
    sum_dollars,
    pending_batch_sql,
    variance_report_sql,
)
from remitflow.queries.finance_sql import NEGATIVE_BALANCE_CARRY_FORWARD

SUBMISSION_ROWS = f"""
SELECT claim_id, member_id, provider_npi, {AMOUNT}, adjudication_decision, DATE '2024-03-29' AS payment_batch_date,
       'ACH_20240329_schedule' AS ach_batch_id, 'SUBMITTED' AS payment_status, NULL::DATE AS settlement_date,
       NULL::VARCHAR AS rejection_reason
FROM {pending_batch_sql()}
"""

RECORD_SUBMISSIONS = f"SELECT * FROM payments UNION ALL {SUBMISSION_ROWS}"

DAILY_PAYMENT_CYCLE = f"""
WITH today AS (FROM {answered(f"({RECORD_SUBMISSIONS})")} WHERE payment_batch_date = DATE '2024-03-29'),
batch AS (
    SELECT provider_npi, row_number() OVER (ORDER BY min(claim_id)) AS entry_seq, count(*) AS claims,
           sum({AMOUNT}) AS amount, count(*) FILTER (payment_status = 'SETTLED') AS settled,
           count(*) FILTER (payment_status = 'REJECTED') AS rejected
    FROM today WHERE claim_id NOT IN (SELECT claim_id FROM payments) GROUP BY provider_npi
)
SELECT provider_npi, max(entry_seq) AS entry_seq, coalesce(max(claims), 0) AS claim_count,
       {sum_dollars("amount")} AS batch_amount, coalesce(max(settled), 0) AS settled_count,
       coalesce(max(rejected), 0) AS rejected_count, {sum_dollars("paid")} AS paid_amount,
       {sum_at_ledger_precision("entered_debit")} AS gl_amount, abs(paid_amount - gl_amount)::DECIMAL(35, 6) AS variance_usd,
       CASE WHEN variance_usd > 10000 THEN 'ALERT' WHEN variance_usd > 1 THEN 'REVIEW' ELSE 'MATCHED' END AS status
FROM (
    FROM batch
    UNION ALL BY NAME SELECT provider_npi, {AMOUNT} AS paid FROM today WHERE payment_status = 'SUBMITTED'
    UNION ALL BY NAME SELECT provider_npi, entered_debit FROM {CLAIM_LINES} WHERE accounting_date = DATE '2024-03-29'
) GROUP BY provider_npi
"""

_MISSED_BATCHES = " UNION ALL ".join(
    f"SELECT *, DATE '{day}' AS payment_batch_date FROM {pending_batch_sql(day)}"
    for day in (
        "2024-03-29",
        "2024-04-01",
        "2024-04-02",
        "2024-04-03",
        "2024-04-04",
        "2024-04-05",
    )
)

DISBURSEMENT_CATCH_UP = f"""
SELECT claim_id, member_id, provider_npi, {AMOUNT}, adjudication_decision, payment_batch_date,
       strftime(payment_batch_date, 'ACH_%Y%m%d_schedule') AS ach_batch_id
FROM ({_MISSED_BATCHES}) QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY payment_batch_date) = 1
"""

DISBURSEMENT_RESTART = f"""
WITH known_at_start AS (FROM adjudications WHERE adjudicated_at < TIMESTAMP '2024-03-29 14:00:00')
SELECT provider_npi, row_number() OVER (ORDER BY min(claim_id)) AS entry_seq,
       (sum({AMOUNT}) * 100)::BIGINT AS entry_cents, count(*) AS recorded_claims, {sum_dollars(AMOUNT)} AS recorded_amount
FROM {pending_batch_sql(versions="known_at_start")} GROUP BY provider_npi
"""

HELD_BATCH_RELEASE = f"""
WITH on_friday AS (FROM adjudications WHERE adjudicated_at < TIMESTAMP '2024-03-29 20:50:00'),
on_monday AS (FROM adjudications WHERE adjudicated_at < TIMESTAMP '2024-04-01 14:00:00'),
held AS (SELECT *, true AS was_held FROM {pending_batch_sql(versions="on_friday")}),
sent AS (FROM held UNION ALL SELECT *, false FROM {pending_batch_sql("2024-04-01", "on_monday")} ANTI JOIN held USING (claim_id))
SELECT claim_id, provider_npi, {AMOUNT}, if(was_held, DATE '2024-03-29', DATE '2024-04-01') AS payment_batch_date,
       strftime(payment_batch_date, 'ACH_%Y%m%d_schedule') AS ach_batch_id, was_held,
       if(was_held, TIMESTAMP '2024-04-01 15:00:00', TIMESTAMP '2024-04-01 14:30:00') AS sent_at,
       dense_rank() OVER (PARTITION BY was_held ORDER BY first_claim_id) AS entry_seq
FROM (SELECT *, min(claim_id) OVER (PARTITION BY was_held, provider_npi) AS first_claim_id FROM sent)
"""

NETTED_ACH_FILE = f"""
WITH today AS (SELECT *, DATE '2024-03-29' AS batch_date FROM {pending_batch_sql()}),
debts AS (
    SELECT provider_npi, arg_max(debt_after, payment_batch_date) AS debt FROM ({NEGATIVE_BALANCE_CARRY_FORWARD})
    WHERE payment_batch_date < DATE '2024-03-29' GROUP BY ALL HAVING debt > 0
), balances AS (
    SELECT provider_npi, {sum_dollars(AMOUNT)} AS net_amount, {sum_dollars("debt")} AS debt_before,
           greatest(debt_before - net_amount, 0)::DECIMAL(28, 2) AS debt_after, min(claim_id) AS claim_id
    FROM (FROM today UNION ALL BY NAME FROM debts) GROUP BY provider_npi
), payouts AS (
    SELECT today.* REPLACE (net_amount - debt_before AS {AMOUNT}) FROM today JOIN balances USING (claim_id)
    WHERE net_amount > debt_before
)
SELECT line_no, provider_npi, line, net_amount, debt_before, debt_after
FROM (FROM {file_lines_sql("payouts")} LEFT JOIN {entries_sql("payouts")} ON line_no = entry_seq + 2)
FULL JOIN balances USING (provider_npi)
"""

REISSUE_BATCH = f"""
WITH decided AS (
    SELECT claim_id, provider_npi,
           CASE WHEN rejection_reason IN ('REJ-77', 'REJ-82') THEN 'MANUAL_REVIEW'
                WHEN coalesce(amount, 0) <= 0 THEN 'NOT_PAYABLE'
                WHEN routing_number IS NULL THEN 'BAD_ACCOUNT' ELSE 'REISSUED' END AS outcome,
           CASE WHEN outcome = 'REISSUED' THEN amount END AS reissued_amount
    FROM ({REISSUE_CANDIDATES})
    LEFT JOIN (FROM ({VALIDATE_PROVIDER_ACCOUNTS}) WHERE routing_ok AND account_ok AND NOT conflicting)
    USING (provider_npi)
    LEFT JOIN (SELECT claim_id, provider_npi, {HALF_EVEN} AS amount FROM {LATEST_VERSIONS} WHERE {IS_PAYABLE})
    USING (claim_id, provider_npi) WHERE last_attempt_date < DATE '2024-04-08'
)
SELECT decided.*, entry_seq, entry_cents FROM decided LEFT JOIN (
    SELECT provider_npi, outcome, row_number() OVER (ORDER BY min(claim_id)) AS entry_seq,
           (sum(reissued_amount) * 100)::BIGINT AS entry_cents
    FROM decided WHERE outcome = 'REISSUED' GROUP BY provider_npi, outcome
) USING (provider_npi, outcome)
"""

LIVE_RUNBOOK_CHECKS = f"""
WITH recorded AS ({RECORD_SUBMISSIONS}),
live AS (
    FROM recorded WHERE payment_batch_date <> DATE '2024-03-29'
    UNION ALL FROM {answered("recorded")} WHERE payment_batch_date = DATE '2024-03-29'
)
SELECT * REPLACE (amount::DECIMAL(35, 6) AS amount) FROM (
    WITH payments AS (FROM live)
    SELECT 'MISMATCH' AS check_name, payment_date AS batch_date, provider_npi, NULL AS claim_id, status AS finding,
           variance_usd AS amount
    FROM {variance_report_sql()} WHERE payment_date = DATE '2024-03-29' AND status <> 'MATCHED'
    UNION ALL SELECT 'LATE', batch_date, provider_npi, claim_id, NULL, amount FROM ({LATE_ADJUDICATIONS})
    UNION ALL SELECT 'REJECTED', payment_batch_date, provider_npi, claim_id, rejection_reason, {AMOUNT}
    FROM payments WHERE payment_batch_date = DATE '2024-03-29' AND payment_status = 'REJECTED'
    UNION ALL SELECT 'DUPLICATE', DATE '2024-04-01', NULL, claim_id, NULL, staged_amount
    FROM ({DUPLICATE_CLAIMS.replace("2024-03-29", "2024-04-01")})
    UNION ALL SELECT 'PREFLIGHT', DATE '2024-04-01', provider_npi, NULL, issue, total_amount
    FROM ({ACH_PREFLIGHT_CHECKS.replace("2024-03-29", "2024-04-01")})
)
"""

BATCH_SUMMARY = f"""
SELECT batch_date, coalesce(max(ach_batch_id), 'N/A') AS ach_batch_id, count(claim_id) AS claim_count,
       count(DISTINCT provider_npi) AS provider_count, {sum_dollars(AMOUNT)} AS total_amount,
       'Claims Payment Batch Complete — ' || batch_date || ' (' || claim_count || ' claims)' AS subject
FROM batch_runs LEFT JOIN payments ON payment_batch_date = batch_date GROUP BY batch_date
"""

ACH_BATCH_ID = """
SELECT claim_id, payment_batch_date, ach_batch_id, strftime(batch_date, 'ACH_%Y%m%d_') || run_id[:8] AS run_batch_id
FROM payments LEFT JOIN batch_runs ON payment_batch_date = batch_date
"""
