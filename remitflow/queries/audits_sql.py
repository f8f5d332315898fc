"""DuckDB reference SQL for the audit queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    CAN_BE_PAID,
    CURRENT_RECORDS,
    HALF_EVEN,
    HALF_UP,
    IS_LATEST_VERSION,
    LATEST_VERSIONS,
    IS_ACTIVE,
    LATEST_FIRST,
    IS_PAYABLE,
    RETURNED,
    sum_dollars,
    pending_batch_sql,
)

LATE_ADJUDICATIONS = f"""
SELECT batch_date, claim_id, provider_npi, adjudicated_at, {HALF_EVEN} AS amount,
       (epoch_us(adjudicated_at) - epoch_us(started_at)) // 60000000 AS minutes_late
FROM adjudications JOIN batch_runs ON adjudicated_at::DATE = batch_date AND adjudicated_at > started_at
WHERE {IS_PAYABLE} AND claim_id NOT IN (SELECT claim_id FROM payments)
QUALIFY row_number() OVER (PARTITION BY batch_date, claim_id ORDER BY {LATEST_FIRST}) = 1
"""

ROUNDING_DRIFT = f"""
SELECT provider_npi, count(*) AS claim_count, count(*) FILTER ({HALF_UP} <> {HALF_EVEN}) AS affected_claims,
       {sum_dollars(HALF_UP)} AS half_up_total, {sum_dollars(HALF_EVEN)} AS half_even_total,
       (half_up_total - half_even_total)::DECIMAL(28, 2) AS drift
FROM (FROM adjudications WHERE {IS_PAYABLE} AND {AMOUNT} IS NOT NULL QUALIFY {IS_LATEST_VERSION}) GROUP BY provider_npi
"""

CLAIMS_WITHOUT_ACCOUNTS = f"""
WITH waiting AS (
    FROM adjudications
    WHERE {IS_PAYABLE} AND adjudicated_at::DATE <= DATE '2024-03-29' AND claim_id NOT IN (SELECT claim_id FROM payments)
)
SELECT provider_npi, count(*) AS blocked_claims, {sum_dollars(HALF_EVEN)} AS blocked_amount,
       min(adjudicated_at) AS oldest_adjudicated_at
FROM (FROM waiting WHERE claim_id NOT IN (SELECT claim_id FROM waiting JOIN provider_accounts USING (provider_npi))
      QUALIFY {IS_LATEST_VERSION})
GROUP BY provider_npi
"""

STALE_APPROVALS = f"""
SELECT claim_id, b.provider_npi, b.{AMOUNT} AS amount,
       CASE WHEN NOT coalesce(n.{IS_PAYABLE}, false) THEN 'NOT_PAYABLE'
            WHEN n.provider_npi IS DISTINCT FROM b.provider_npi THEN 'PROVIDER_CHANGED' END AS reason,
       n.adjudication_decision AS newest_decision, n.provider_npi AS newest_provider_npi, adjudicated_at AS newest_at
FROM {pending_batch_sql()} b
JOIN (FROM adjudications WHERE adjudicated_at::DATE <= DATE '2024-03-29' QUALIFY {IS_LATEST_VERSION}) n USING (claim_id)
WHERE reason IS NOT NULL
"""

PAYMENT_CORRECTIONS_DUE = f"""
SELECT claim_id, provider_npi, {AMOUNT} AS paid_amount, entitled_amount,
       (entitled_amount - paid_amount)::DECIMAL(28, 2) AS correction,
       CASE WHEN correction < 0 THEN 'RECOVER' ELSE 'TOP_UP' END AS action
FROM payments JOIN (
    SELECT claim_id, CASE WHEN adjudication_decision = 'DENIED' THEN 0 WHEN {IS_PAYABLE} THEN {HALF_EVEN} END
                     AS entitled_amount FROM {LATEST_VERSIONS}
) USING (claim_id)
WHERE {IS_ACTIVE} AND entitled_amount <> {AMOUNT}
"""

PAYMENT_AUTHORIZATION_AUDIT = f"""
WITH paid AS (
    SELECT claim_id AS paid_claim, provider_npi AS payee, {AMOUNT} AS paid_amount, payment_batch_date, started_at
    FROM payments JOIN batch_runs ON payment_batch_date = batch_date
)
SELECT paid_claim AS claim_id, payment_batch_date,
       CASE WHEN adjudicated_at IS NULL THEN 'NO_VERSION'
            WHEN NOT coalesce({IS_PAYABLE}, false) THEN 'NOT_PAYABLE'
            WHEN provider_npi IS DISTINCT FROM payee THEN 'WRONG_PROVIDER'
            WHEN paid_amount <> {HALF_EVEN} AND paid_amount = {HALF_UP} THEN 'ROUNDED_HALF_UP'
            WHEN paid_amount IS DISTINCT FROM {HALF_EVEN} THEN 'WRONG_AMOUNT' END AS finding,
       paid_amount, {HALF_EVEN} AS authorized_amount, adjudicated_at AS version_at
FROM (FROM paid LEFT JOIN adjudications ON claim_id = paid_claim AND adjudicated_at <= started_at
      QUALIFY row_number() OVER (PARTITION BY paid_claim ORDER BY {LATEST_FIRST}) = 1)
WHERE finding IS NOT NULL
"""

BATCH_HISTORY_REPLAY = f"""
WITH attempts AS (
    FROM adjudications JOIN provider_accounts USING (provider_npi)
    JOIN batch_runs ON adjudicated_at <= started_at AND adjudicated_at::DATE <= batch_date WHERE {IS_PAYABLE}
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, batch_date ORDER BY {LATEST_FIRST}, routing_number, account_number) = 1
), replayed AS (
    SELECT claim_id, batch_date AS replay_date, provider_npi AS replay_provider_npi, {HALF_EVEN} AS replay_amount
    FROM attempts WHERE {CAN_BE_PAID} QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_date) = 1
), paid AS (
    SELECT claim_id, payment_batch_date AS paid_date, provider_npi AS paid_provider_npi, {AMOUNT} AS paid_amount
    FROM payments
)
SELECT claim_id,
       CASE WHEN paid_date IS NULL THEN 'NOT_RECORDED' WHEN replay_date IS NULL THEN 'NOT_SELECTED'
            WHEN paid_date < replay_date THEN 'PAID_EARLIER' WHEN paid_date > replay_date THEN 'PAID_LATER'
            WHEN paid_provider_npi <> replay_provider_npi THEN 'OTHER_PROVIDER'
            WHEN paid_amount <> replay_amount THEN 'OTHER_AMOUNT' ELSE 'SAME' END AS outcome,
       * EXCLUDE (claim_id)
FROM replayed FULL JOIN paid USING (claim_id)
"""

CLAIM_LIFECYCLE = f"""
SELECT claim_id,
       CASE WHEN payment_status = 'SETTLED' AND gl_posting_date IS NOT NULL THEN 'POSTED'
            WHEN payment_status IS NOT NULL THEN payment_status
            WHEN first_payable_at IS NOT NULL THEN 'AWAITING_PAYMENT' ELSE 'NOT_PAYABLE' END AS stage,
       first_adjudicated_at, first_payable_at, payment_batch_date, settlement_date, gl_posting_date,
       (payment_batch_date - first_payable_at::DATE)::INT AS days_to_pay
FROM (SELECT claim_id, min(adjudicated_at) AS first_adjudicated_at,
             min(adjudicated_at) FILTER ({IS_PAYABLE}) AS first_payable_at FROM adjudications GROUP BY ALL)
FULL JOIN (
    SELECT *, (SELECT min(gl_posting_date) FROM gl_claim_status g
               WHERE g.claim_id = p.claim_id AND g.ach_batch_id = p.ach_batch_id
               AND gl_reconciliation_status = 'MATCHED') AS gl_posting_date
    FROM payments p
) USING (claim_id)
"""

DOUBLE_PAID_CLAIMS = f"""
SELECT claim_id, provider_npi, count(*) AS live_batches, min(r.payment_batch_date) AS first_batch_date,
       max(r.payment_batch_date) AS last_batch_date, ({AMOUNT} * (count(*) - 1))::DECIMAL(28, 2) AS excess_amount
FROM (FROM {CURRENT_RECORDS} WHERE {IS_ACTIVE}) r LEFT JOIN payments USING (claim_id)
GROUP BY claim_id, provider_npi, {AMOUNT} HAVING count(*) >= 2
"""

SUSPECTED_DUPLICATE_PAYMENTS = f"""
SELECT claim_id, lag(claim_id) OVER w AS earlier_claim_id, member_id, provider_npi, {AMOUNT}, payment_batch_date,
       (payment_batch_date - lag(payment_batch_date) OVER w)::INT AS days_apart
FROM payments WHERE {IS_ACTIVE} AND member_id IS NOT NULL AND {AMOUNT} > 0
WINDOW w AS (PARTITION BY member_id, provider_npi, {AMOUNT} ORDER BY payment_batch_date, claim_id)
QUALIFY days_apart <= 14
"""

PAYMENT_RECORD_DRIFT = f"""
SELECT claim_id, payment_batch_date, difference, CASE WHEN difference = 'CHANGED' THEN changed END AS changed_columns,
       payments_status, record_status
FROM (
    SELECT claim_id, payment_batch_date, p.payment_status AS payments_status, r.payment_status AS record_status,
           concat_ws(',', CASE WHEN p.ach_batch_id IS DISTINCT FROM r.ach_batch_id THEN 'ach_batch_id' END,
                     CASE WHEN p.payment_status IS DISTINCT FROM r.payment_status THEN 'payment_status' END,
                     CASE WHEN p.settlement_date IS DISTINCT FROM r.settlement_date THEN 'settlement_date' END,
                     CASE WHEN p.rejection_reason IS DISTINCT FROM r.rejection_reason THEN 'rejection_reason' END)
               AS changed,
           CASE WHEN recorded_at IS NULL THEN 'ONLY_IN_PAYMENTS' WHEN provider_npi IS NULL THEN 'ONLY_IN_RECORDS'
                WHEN changed <> '' THEN 'CHANGED' END AS difference
    FROM payments p FULL JOIN {CURRENT_RECORDS} r USING (claim_id, payment_batch_date)
) WHERE difference IS NOT NULL
"""

REISSUE_CANDIDATES = f"""
SELECT p.claim_id, provider_npi, {AMOUNT}, p.payment_status, p.rejection_reason, count(r.claim_id) AS later_attempts,
       coalesce(max(r.payment_batch_date), max(p.payment_batch_date)) AS last_attempt_date,
       (DATE '2024-04-08' - last_attempt_date)::INT AS days_waiting
FROM payments p LEFT JOIN {CURRENT_RECORDS} r ON r.claim_id = p.claim_id AND r.payment_batch_date > p.payment_batch_date
WHERE p.{RETURNED} AND {AMOUNT} > 0 GROUP BY 1, 2, 3, 4, 5 HAVING count(*) FILTER (r.{IS_ACTIVE}) = 0
"""
