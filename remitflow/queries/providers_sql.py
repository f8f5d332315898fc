"""DuckDB SQL for the expected results of the provider queries."""

from remitflow.queries.claims_sql import LATEST_ADJUDICATION
from remitflow.queries.common_sql import AMOUNT, IS_ACTIVE, sum_dollars, month_of

PROVIDER_SCORECARD = f"""
SELECT provider_npi, coalesce(claims, 0) AS claim_count, denial_rate, revised_rate, coalesce(paid, 0) AS payment_count,
       coalesce(amount, 0) AS paid_amount, rejection_rate, median_payment
FROM (SELECT provider_npi, count(*) AS claims,
             count(*) FILTER (adjudication_decision = 'DENIED') / count(*) AS denial_rate,
             count(*) FILTER (version_count > 1) / count(*) AS revised_rate
      FROM ({LATEST_ADJUDICATION}) WHERE provider_npi IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT provider_npi, count(*) AS paid, {sum_dollars(AMOUNT, IS_ACTIVE)} AS amount,
                  count(*) FILTER (payment_status = 'REJECTED') / count(*) AS rejection_rate,
                  list({AMOUNT} ORDER BY {AMOUNT})[(count(*) + 1) // 2] AS median_payment
           FROM payments GROUP BY ALL) USING (provider_npi)
"""

TOP_PROVIDERS_BY_MONTH = f"""
WITH ranked AS (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY paid_amount DESC, provider_npi) AS provider_rank,
           provider_npi, paid_amount, paid_amount / nullif(sum(paid_amount) OVER (PARTITION BY month), 0) AS month_share
    FROM (SELECT {month_of("payment_batch_date")} AS month, provider_npi, {sum_dollars(AMOUNT)} AS paid_amount
          FROM payments WHERE {IS_ACTIVE} GROUP BY ALL)
)
SELECT r.*, b.provider_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.provider_npi = r.provider_npi AND b.month = r.month - INTERVAL 1 MONTH
WHERE r.provider_rank <= 20
"""

PROVIDER_PAYMENT_SPIKES = f"""
WITH days AS (SELECT provider_npi, payment_batch_date, {sum_dollars(AMOUNT)} AS day_amount FROM payments GROUP BY ALL)
SELECT d.*, count(*) AS history_days, {sum_dollars("h.day_amount")} AS history_amount,
       (d.day_amount * history_days::INT)::DOUBLE / history_amount::DOUBLE AS spike_ratio
FROM days d JOIN days h
ON h.provider_npi = d.provider_npi AND d.payment_batch_date - h.payment_batch_date BETWEEN 1 AND 28
GROUP BY 1, 2, 3
HAVING history_days >= 5 AND history_amount > 0 AND d.day_amount * history_days::INT > 5 * history_amount
"""

_CLIPPING_ITERATION_CTES = ", ".join(f"""kept_{iteration + 1} AS MATERIALIZED (
        SELECT * EXCLUDE (cap, rounds), rounds + bool_or(amount > cap) OVER (PARTITION BY provider_npi)::INT AS rounds
        FROM (SELECT *, avg(amount) OVER w + 3 * stddev_pop(amount) OVER w + 1e-9 AS cap FROM kept_{iteration}
              WINDOW w AS (PARTITION BY provider_npi))
        QUALIFY amount <= cap)""" for iteration in range(10))

PROVIDER_AMOUNT_LIMITS = f"""
WITH kept_0 AS (
    SELECT provider_npi, {AMOUNT} AS amount, count(*) OVER (PARTITION BY provider_npi) AS payment_count, 0 AS rounds
    FROM payments WHERE {AMOUNT} > 0 QUALIFY payment_count >= 20
), {_CLIPPING_ITERATION_CTES}
SELECT provider_npi, payment_count, count(*) AS kept_count, rounds, avg(amount) AS kept_mean, max(amount) AS kept_max,
       avg(amount) + 3 * stddev_pop(amount) AS upper_limit
FROM kept_10 GROUP BY ALL
"""

PAYEE_GROUPS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT provider_npi, [routing_number, account_number] AS account FROM provider_accounts
    WHERE provider_npi IS NOT NULL AND routing_number <> '' AND account_number <> ''
), reached AS (
    SELECT provider_npi, provider_npi AS other FROM provider_accounts WHERE provider_npi IS NOT NULL
    UNION
    SELECT r.provider_npi, b.provider_npi
    FROM reached r JOIN held a ON a.provider_npi = r.other JOIN held b USING (account)
), members AS (SELECT provider_npi, min(other) AS group_id, count(*) AS group_providers FROM reached GROUP BY ALL)
SELECT m.*, group_accounts, group_paid_amount FROM members m
JOIN (SELECT group_id, count(DISTINCT account) AS group_accounts
      FROM members LEFT JOIN held USING (provider_npi) GROUP BY ALL) USING (group_id)
JOIN (SELECT group_id, {sum_dollars(AMOUNT, IS_ACTIVE)} AS group_paid_amount
      FROM members LEFT JOIN payments USING (provider_npi) GROUP BY ALL) USING (group_id)
"""

_PROPAGATION_ITERATION_CTES = ", ".join(f"""scores_{iteration + 1} AS MATERIALIZED (
        SELECT provider_npi, base_risk, count(member_id) AS member_count,
               coalesce((base_risk + avg(member_score) FILTER (member_id IS NOT NULL)) / 2, base_risk) AS risk_score
        FROM (SELECT *, avg(risk_score) OVER (PARTITION BY member_id) AS member_score
              FROM scores_{iteration} LEFT JOIN links USING (provider_npi))
        GROUP BY provider_npi, base_risk)""" for iteration in range(10))

PROVIDER_RISK_PROPAGATION = f"""
WITH links AS (SELECT DISTINCT provider_npi, member_id FROM payments WHERE member_id IS NOT NULL),
scores_0 AS (
    SELECT provider_npi, count(*) FILTER (payment_status = 'REVERSED') / count(*) AS base_risk, base_risk AS risk_score
    FROM payments GROUP BY provider_npi
), {_PROPAGATION_ITERATION_CTES}
SELECT provider_npi, member_count, base_risk, risk_score FROM scores_10
"""
