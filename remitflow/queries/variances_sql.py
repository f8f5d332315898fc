"""DuckDB SQL equivalents of the variance queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    CLAIM_LINES,
    LATEST_GL_STATUSES,
    IS_ACTIVE,
    RETURNED,
    sum_at_ledger_precision,
    sum_dollars,
    variance_report_sql,
)

VARIANCE_CAUSES = f"""
WITH parts AS (
    SELECT payment_batch_date AS day, provider_npi AS npi, payment_status, {AMOUNT} FROM payments
    UNION ALL BY NAME
    SELECT accounting_date AS day, l.provider_npi AS npi, entered_debit,
           p.claim_id IS NULL AND l.claim_id IN (SELECT claim_id FROM adjudications) AS unrecorded,
           payment_batch_date <> accounting_date AS misdated
    FROM {CLAIM_LINES} l LEFT JOIN payments p ON p.claim_id = l.claim_id
), split AS (
    SELECT payment_date, provider_npi, any_value(gl_amount - paid_amount)::DECIMAL(35, 6) AS gap,
           {sum_dollars(AMOUNT, "payment_status = 'SETTLED'")} AS settled_amount,
           {sum_dollars(AMOUNT, RETURNED)} AS returned_amount,
           {sum_at_ledger_precision("entered_debit", "unrecorded")} AS unrecorded_amount,
           {sum_at_ledger_precision("entered_debit", "misdated")} AS misdated_amount,
           (gap - settled_amount - returned_amount - unrecorded_amount - misdated_amount)::DECIMAL(35, 6)
               AS unexplained_amount,
           [abs(settled_amount), abs(returned_amount), abs(unrecorded_amount), abs(misdated_amount),
            abs(unexplained_amount)] AS sizes
    FROM {variance_report_sql()} JOIN parts ON day = payment_date AND npi IS NOT DISTINCT FROM provider_npi
    WHERE status <> 'MATCHED' GROUP BY payment_date, provider_npi
)
SELECT * EXCLUDE sizes,
       ['SETTLED', 'RETURNED', 'UNRECORDED', 'MISDATED', 'UNEXPLAINED'][list_position(sizes, list_max(sizes))]
           AS main_cause
FROM split
"""

VARIANCE_TIMING_OFFSETS = f"""
WITH gaps AS (
    SELECT payment_date, provider_npi, (gl_amount - paid_amount)::DECIMAL(35, 6) AS gap
    FROM {variance_report_sql(IS_ACTIVE)} WHERE status <> 'MATCHED'
)
SELECT a.*, b.payment_date AS offset_date, b.gap AS offset_gap, (a.gap + b.gap)::DECIMAL(35, 6) AS net_gap
FROM gaps a JOIN gaps b
ON a.provider_npi = b.provider_npi AND b.payment_date - a.payment_date BETWEEN 1 AND 7 AND abs(a.gap + b.gap) <= 1
QUALIFY row_number() OVER (PARTITION BY a.payment_date, a.provider_npi ORDER BY b.payment_date) = 1
"""

VARIANCE_STREAKS = f"""
SELECT provider_npi, min(payment_date) AS start_date, max(payment_date) AS end_date, count(*) AS date_count,
       count(*) FILTER (status = 'ALERT') AS alert_count, sum(variance_usd)::DECIMAL(35, 6) AS total_variance,
       max(payment_date) = max(last_date) AS is_ongoing
FROM (SELECT *, max(payment_date) OVER (PARTITION BY provider_npi) AS last_date,
             row_number() OVER (PARTITION BY provider_npi ORDER BY payment_date)
             - row_number() OVER (PARTITION BY provider_npi, status = 'MATCHED' ORDER BY payment_date) AS island
      FROM {variance_report_sql(IS_ACTIVE)})
WHERE status <> 'MATCHED' GROUP BY provider_npi, island HAVING count(*) >= 3
"""

PROVIDER_RUNNING_BALANCE = f"""
WITH days AS (
    SELECT provider_npi, activity_date, {sum_dollars("paid")} AS paid_amount, {sum_at_ledger_precision("net")} AS gl_net_amount FROM (
        SELECT provider_npi, payment_batch_date AS activity_date, {AMOUNT} AS paid FROM payments WHERE {IS_ACTIVE}
        UNION ALL BY NAME
        SELECT provider_npi, accounting_date AS activity_date, entered_debit - entered_credit AS net FROM {CLAIM_LINES}
    ) GROUP BY ALL
), balances AS (
    SELECT *, (sum(paid_amount - gl_net_amount) OVER (PARTITION BY provider_npi ORDER BY activity_date))::DECIMAL(35, 6)
              AS balance FROM days
), spells AS (
    SELECT *, count(*) FILTER (abs(balance) <= 1) OVER (PARTITION BY provider_npi ORDER BY activity_date) AS spell
    FROM balances
)
SELECT * EXCLUDE spell, CASE WHEN abs(balance) > 1 THEN
       min(activity_date) FILTER (abs(balance) > 1) OVER (PARTITION BY provider_npi, spell) END AS open_since
FROM spells
"""

CLAIM_GL_MATCH = f"""
WITH lines AS (FROM {CLAIM_LINES} WHERE entered_debit <> 0),
named AS (FROM lines QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY accounting_date, page_id, position) = 1),
remaining AS (
    SELECT *, row_number() OVER (PARTITION BY provider_npi, payment_batch_date, {AMOUNT} ORDER BY claim_id) AS turn
    FROM payments ANTI JOIN named USING (claim_id)
), anonymous AS (
    SELECT *, row_number() OVER (PARTITION BY provider_npi, accounting_date, entered_debit ORDER BY page_id, position)
              AS turn
    FROM lines WHERE description = 'CLAIM PAYMENT'
), matches AS (
    SELECT claim_id, 'REFERENCE' AS kind, page_id, position, entered_debit, accounting_date FROM named
    UNION ALL
    SELECT p.claim_id, 'AMOUNT', page_id, position, entered_debit, accounting_date FROM remaining p JOIN anonymous l
    ON (p.provider_npi, payment_batch_date, p.turn) = (l.provider_npi, accounting_date, l.turn)
    AND {AMOUNT} = entered_debit
)
SELECT claim_id, coalesce(kind, 'NONE') AS match_type, page_id, position,
       (entered_debit - {AMOUNT})::DECIMAL(35, 6) AS amount_difference,
       (accounting_date - payment_batch_date)::INT AS lag_days
FROM payments LEFT JOIN matches USING (claim_id)
"""

DUPLICATE_GL_POSTINGS = f"""
SELECT claim_id, p.provider_npi, count(*) AS posting_count, {sum_at_ledger_precision("entered_debit")} AS posted_amount,
       (posted_amount - {AMOUNT})::DECIMAL(35, 6) AS excess_amount, min(accounting_date) AS first_posting_date,
       max(accounting_date) AS last_posting_date
FROM {CLAIM_LINES} JOIN payments p USING (claim_id) WHERE entered_debit > 0
GROUP BY claim_id, p.provider_npi, {AMOUNT} HAVING count(*) >= 2
"""

GL_MARK_AUDIT = f"""
SELECT claim_id, ach_batch_id, {AMOUNT},
       CASE WHEN gl_reconciliation_status = 'MATCHED' THEN
                 CASE WHEN match_type = 'NONE' THEN 'MATCHED_WITHOUT_LINE'
                      WHEN abs(amount_difference) >= 0.01 THEN 'MATCHED_WITH_OTHER_AMOUNT' END
            WHEN abs(amount_difference) < 0.01 THEN 'BOOKED_BUT_NOT_MATCHED' END AS finding,
       gl_reconciliation_status, page_id, position, amount_difference
FROM payments JOIN ({CLAIM_GL_MATCH}) USING (claim_id) LEFT JOIN {LATEST_GL_STATUSES} USING (claim_id, ach_batch_id)
WHERE finding IS NOT NULL
"""

UNCREDITED_RETURNS = f"""
SELECT claim_id, p.provider_npi, payment_batch_date, payment_status, {sum_at_ledger_precision("entered_debit")} AS debited,
       {sum_at_ledger_precision("entered_credit")} AS credited, max(accounting_date) AS last_posting_date,
       (debited - credited)::DECIMAL(35, 6) AS overstated
FROM payments p JOIN {CLAIM_LINES} USING (claim_id) WHERE {RETURNED} GROUP BY 1, 2, 3, 4 HAVING overstated >= 0.01
"""

GL_FIFO_CLEARING = f"""
WITH paid AS (
    SELECT provider_npi, payment_batch_date AS payment_date, sum({AMOUNT})::DECIMAL(34, 6) AS size,
           sum(size) OVER (PARTITION BY provider_npi ORDER BY payment_batch_date) AS reach
    FROM payments WHERE {AMOUNT} > 0 GROUP BY 1, 2
), debited AS (
    SELECT provider_npi, accounting_date AS gl_date, sum(entered_debit) AS size,
           sum(size) OVER (PARTITION BY provider_npi ORDER BY accounting_date) AS reach
    FROM {CLAIM_LINES} WHERE entered_debit > 0 AND provider_npi IS NOT NULL GROUP BY 1, 2
), cleared AS (
    SELECT provider_npi, payment_date, gl_date,
           least(p.reach, d.reach) - greatest(p.reach - p.size, d.reach - d.size) AS amount
    FROM paid p JOIN debited d USING (provider_npi) WHERE amount > 0
)
SELECT provider_npi, payment_date, gl_date, amount::DECIMAL(34, 6) AS amount FROM (
    FROM cleared
    UNION ALL BY NAME
    SELECT provider_npi, payment_date, size - coalesce(sum(amount), 0) AS amount
    FROM paid LEFT JOIN cleared USING (provider_npi, payment_date) GROUP BY 1, 2, size
    UNION ALL BY NAME
    SELECT provider_npi, gl_date, size - coalesce(sum(amount), 0) AS amount
    FROM debited LEFT JOIN cleared USING (provider_npi, gl_date) GROUP BY 1, 2, size
) WHERE amount > 0
"""
