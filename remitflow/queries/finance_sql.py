"""DuckDB SQL for the expected results of the finance queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    BANKS,
    CLAIM_LINES,
    HALF_EVEN,
    LATEST_GL_STATUSES,
    LATEST_VERSIONS,
    IS_ACTIVE,
    LATEST_FIRST,
    IS_PAYABLE,
    RETURNED,
    age_band,
    sum_at_ledger_precision,
    sum_dollars,
    month_of,
    weekdays_after,
)

MONTH_END_CLOSE = f"""
SELECT ['PROVIDER', 'MONTH', NULL, 'TOTAL'][grouping(month, provider_npi) + 1] AS level, month, provider_npi,
       {sum_dollars(AMOUNT)} AS sent_amount, {sum_dollars(AMOUNT, RETURNED)} AS returned_amount,
       {sum_at_ledger_precision("entered_debit")} AS gl_debits, {sum_at_ledger_precision("entered_credit")} AS gl_credits,
       ((sent_amount - returned_amount) - (gl_debits - gl_credits))::DECIMAL(35, 6) AS difference
FROM (
    SELECT {month_of("payment_batch_date")} AS month, provider_npi, payment_status, {AMOUNT} FROM payments
    UNION ALL BY NAME
    SELECT {month_of("accounting_date")} AS month, provider_npi, entered_debit, entered_credit FROM {CLAIM_LINES}
) GROUP BY ROLLUP (month, provider_npi)
"""

GL_STATUS_AGING = f"""
SELECT coalesce(gl_reconciliation_status, 'NO_MARK') AS gl_status, payment_status,
       {age_band("DATE '2024-04-01' - payment_batch_date")} AS age_band, count(*) AS payment_count,
       {sum_dollars(AMOUNT)} AS payment_amount, {sum_dollars("abs(variance_amount_usd)")} AS absolute_variance
FROM payments LEFT JOIN {LATEST_GL_STATUSES} USING (claim_id, ach_batch_id) WHERE gl_status <> 'MATCHED' GROUP BY ALL
"""

UNPAID_LIABILITY_AGING = f"""
WITH in_force AS (
    FROM adjudications JOIN (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')) ends(month_end)
    ON adjudicated_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, claim_id ORDER BY {LATEST_FIRST}) = 1
)
SELECT month_end, provider_npi, {age_band("month_end - adjudicated_at::DATE")} AS age_band, count(*) AS claim_count,
       {sum_dollars(HALF_EVEN)} AS owed_amount
FROM in_force v
WHERE {IS_PAYABLE} AND NOT EXISTS (FROM payments p WHERE p.claim_id = v.claim_id AND payment_batch_date <= month_end)
GROUP BY ALL
"""

DAILY_CASH_IN_TRANSIT = f"""
SELECT calendar_date, count(claim_id) AS payment_count, count(DISTINCT provider_npi) AS provider_count,
       {sum_dollars(AMOUNT)} AS amount
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-04-07', INTERVAL 1 DAY))::DATE AS calendar_date)
LEFT JOIN payments ON payment_batch_date <= calendar_date
AND (payment_status = 'SUBMITTED' OR (payment_status = 'SETTLED' AND settlement_date > calendar_date))
GROUP BY ALL
"""

PAYMENT_CUBE = f"""
SELECT grouping(month, adjudication_decision, network_status, payment_status)::INT AS rolled_up, month,
       adjudication_decision, network_status, payment_status, count(*) AS payment_count,
       count(DISTINCT provider_npi) AS provider_count, {sum_dollars(AMOUNT)} AS amount
FROM (SELECT p.*, {month_of("payment_batch_date")} AS month, network_status
      FROM payments p LEFT JOIN {LATEST_VERSIONS} USING (claim_id))
GROUP BY CUBE (month, adjudication_decision, network_status, payment_status) HAVING count(*) > 0
"""

MEMBER_YEAR_TO_DATE = f"""
WITH paid AS (SELECT *, {month_of("payment_batch_date")} AS paid_in FROM payments WHERE {IS_ACTIVE})
SELECT member_id, month, count(*) FILTER (paid_in = month) AS claim_count,
       {sum_dollars(AMOUNT, "paid_in = month")} AS paid_amount, {sum_dollars(AMOUNT)} AS year_to_date_amount,
       count(DISTINCT provider_npi) AS year_to_date_providers
FROM (SELECT DISTINCT member_id, paid_in AS month FROM paid) JOIN paid USING (member_id)
WHERE year(paid_in) = year(month) AND paid_in <= month GROUP BY member_id, month
"""

NEGATIVE_BALANCE_CARRY_FORWARD = f"""
WITH RECURSIVE days AS (
    SELECT provider_npi, payment_batch_date, {sum_dollars(AMOUNT)} AS net_amount,
           row_number() OVER (PARTITION BY provider_npi ORDER BY payment_batch_date) AS step
    FROM payments GROUP BY 1, 2
), debts AS (
    SELECT provider_npi, step, 0::DECIMAL(28, 2) AS debt_before FROM days WHERE step = 1
    UNION ALL
    SELECT provider_npi, step + 1, greatest(debt_before - net_amount, 0) FROM debts JOIN days USING (provider_npi, step)
)
SELECT provider_npi, payment_batch_date, net_amount, debt_before,
       greatest(net_amount - debt_before, 0)::DECIMAL(28, 2) AS payout,
       greatest(debt_before - net_amount, 0)::DECIMAL(28, 2) AS debt_after
FROM days JOIN debts USING (provider_npi, step)
"""

DEBT_WRITE_OFF = f"""
WITH spells AS (
    SELECT *, count(*) FILTER (debt_before = 0) OVER (PARTITION BY provider_npi ORDER BY payment_batch_date) AS spell
    FROM ({NEGATIVE_BALANCE_CARRY_FORWARD}) WHERE payment_batch_date <= DATE '2024-04-15'
)
SELECT provider_npi, last(debt_after ORDER BY payment_batch_date) AS debt, min(payment_batch_date) AS owed_since,
       max(payment_batch_date) FILTER (net_amount > 0) AS last_reduced_on,
       (DATE '2024-04-15' - coalesce(last_reduced_on, owed_since))::INT AS idle_days, idle_days >= 90 AS is_stale
FROM spells GROUP BY provider_npi, spell HAVING debt > 0
"""

BANK_REJECTION_RATES = f"""
SELECT routing_number, week_start, count(*) AS answered_count, count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (rejected AND rejection_reason IN ('REJ-77', 'REJ-82')) AS manual_count,
       {sum_dollars(AMOUNT, "rejected")} AS rejected_amount, rejected_count / answered_count AS rejection_rate,
       first(rejection_reason ORDER BY alike DESC, rejection_reason) FILTER (rejected AND rejection_reason IS NOT NULL)
           AS top_reason
FROM (SELECT *, date_trunc('week', payment_batch_date)::DATE AS week_start, payment_status = 'REJECTED' AS rejected,
             count(*) OVER (PARTITION BY routing_number, week_start, payment_status, rejection_reason) AS alike
      FROM payments LEFT JOIN {BANKS} USING (provider_npi) WHERE payment_status IN ('SETTLED', 'REJECTED'))
GROUP BY routing_number, week_start
"""

SETTLEMENT_LAG_PERCENTILES = f"""
SELECT routing_number, month, len(lags) AS payment_count, lags[(payment_count * 50 + 99) // 100] AS p50_days,
       lags[(payment_count * 90 + 99) // 100] AS p90_days, lags[(payment_count * 99 + 99) // 100] AS p99_days,
       lags[-1] AS max_days, len(list_filter(lags, lambda days: days <= 2)) / payment_count AS on_time_share
FROM (SELECT routing_number, {month_of("payment_batch_date")} AS month,
             list_sort(list(len({weekdays_after("payment_batch_date", "settlement_date")})::INT)) AS lags
      FROM payments LEFT JOIN {BANKS} USING (provider_npi)
      WHERE payment_status = 'SETTLED' AND settlement_date >= payment_batch_date GROUP BY 1, 2)
"""
