"""DuckDB reference SQL for the bank file queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    sum_dollars,
    pending_batch_sql,
    routing_is_valid,
)

_PENDING_CLAIMS = (
    f"(SELECT *, DATE '2024-03-29' AS batch_date FROM {pending_batch_sql()})"
)

_RECORDED_CLAIMS = f"""(
    SELECT claim_id, provider_npi, {AMOUNT}, payment_batch_date AS batch_date,
           routing_number AS provider_routing_number, account_number AS provider_account_number
    FROM payments JOIN (
        SELECT * FROM provider_accounts WHERE account_number IS NOT NULL AND length(routing_number) >= 9
        QUALIFY row_number() OVER (PARTITION BY provider_npi ORDER BY routing_number, account_number) = 1
    ) USING (provider_npi)
)"""


def entries_sql(claims_sql: str) -> str:
    """Return a subquery that aggregates priced claims into one numbered entry per batch date and provider."""
    return f"""(
    SELECT batch_date, provider_npi, count(*) AS claim_count, {sum_dollars(AMOUNT)} AS total_amount,
           (total_amount * 100)::BIGINT AS total_cents, min(claim_id) AS first_claim_id,
           arg_min(provider_routing_number, claim_id) AS routing_number,
           arg_min(provider_account_number, claim_id) AS account_number,
           row_number() OVER (PARTITION BY batch_date ORDER BY min(claim_id)) AS entry_seq,
           list(claim_id ORDER BY claim_id) AS claim_ids
    FROM {claims_sql} GROUP BY batch_date, provider_npi
)"""


def file_lines_sql(claims_sql: str) -> str:
    """Return a subquery that builds bank file lines from priced claims."""
    return f"""(
    WITH entries AS {entries_sql(claims_sql)},
    files AS (
        SELECT batch_date, strftime(batch_date, '%y%m%d') AS day, count(*) AS n, sum(total_cents)::BIGINT AS cents
        FROM entries GROUP BY batch_date
    )
    SELECT batch_date, line_no, line[1] AS record_type, line FROM (
        SELECT batch_date, entry_seq + 2 AS line_no,
               '622' || routing_number[:9] || rpad(account_number, greatest(length(account_number), 17)::INT, ' ')
               || printf('%010d', total_cents) || 'CLAIM PAYMENT  EXAMPLE012345678' || printf('%07d', entry_seq) AS line
        FROM entries
        UNION ALL
        SELECT batch_date, unnest([1, 2, n + 3, n + 4]), unnest([
            rpad('101 1234567890EXAMPLE HEALTH PLAN    ' || day || '00094101', 94, ' '),
            rpad('5220EXAMPLE HEALTH PLAN1234567890CLMPAY' || day || '   112345678900000001', 94, ' '),
            printf('820000000%06d%012d', n, cents) || repeat('0', 12) || '1234567890' || repeat(' ', 39) || '0000001',
            rpad(printf('9000001000001      %08d%012d', n, cents) || repeat('0', 12), 94, ' ')])
        FROM files
    )
)"""


ACH_BATCH_LINES = f"SELECT * FROM {file_lines_sql(_PENDING_CLAIMS)}"

REBUILD_ACH_FILES = f"""
SELECT batch_date, strftime(batch_date, 'ach/%Y-%m-%d/EXAMPLE_ACH_%Y%m%d.ach') AS file_key, claim_count, entry_count,
       total_cents, recorded - claim_count AS skipped_claims, content_sha256
FROM (SELECT batch_date, count(*) AS claim_count, count(DISTINCT provider_npi) AS entry_count,
             (sum({AMOUNT}) * 100)::BIGINT AS total_cents FROM {_RECORDED_CLAIMS} GROUP BY ALL)
JOIN (SELECT payment_batch_date AS batch_date, count(*) AS recorded FROM payments GROUP BY ALL) USING (batch_date)
JOIN (SELECT batch_date, sha256(string_agg(line, chr(10) ORDER BY line_no)) AS content_sha256
      FROM {file_lines_sql(_RECORDED_CLAIMS)} GROUP BY ALL) USING (batch_date)
"""

ACH_PREFLIGHT_CHECKS = f"""
SELECT provider_npi, issue, claim_count, total_amount FROM (
    SELECT *, unnest([
        CASE WHEN total_amount < 0 THEN 'NEGATIVE_TOTAL' END,
        CASE WHEN total_amount = 0 THEN 'ZERO_TOTAL' END,
        CASE WHEN total_amount >= 100000000 THEN 'AMOUNT_TOO_WIDE' END,
        CASE WHEN length(account_number) > 17 THEN 'ACCOUNT_TOO_LONG' END,
        CASE WHEN NOT regexp_full_match(account_number, '[A-Za-z0-9-]+') THEN 'BAD_ACCOUNT' END,
        CASE WHEN NOT {routing_is_valid("routing_number[:9]")} THEN 'BAD_ROUTING' END,
        CASE WHEN accounts > 1 THEN 'AMBIGUOUS_ACCOUNT' END]) AS issue
    FROM {entries_sql(_PENDING_CLAIMS)}
    JOIN (SELECT provider_npi, count(DISTINCT a) AS accounts FROM provider_accounts a GROUP BY 1) USING (provider_npi)
) WHERE issue IS NOT NULL
"""

PROVIDER_DISBURSEMENTS = f"""
SELECT provider_npi, entry_seq, routing_number, account_number, claim_count, total_amount, total_cents, claim_ids
FROM {entries_sql(_PENDING_CLAIMS)}
"""

PROVIDER_REMITTANCES = f"""
SELECT payment_batch_date, provider_npi, page_no, (count(*) OVER transfer)::INT AS page_count, count(*) AS claim_count,
       {sum_dollars(AMOUNT)} AS page_amount, min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id,
       (sum(sum({AMOUNT})) OVER transfer)::DECIMAL(28, 2) AS transfer_amount
FROM (SELECT *, ceil(row_number() OVER (PARTITION BY payment_batch_date, provider_npi ORDER BY claim_id) / 100)::INT
                AS page_no FROM payments)
GROUP BY payment_batch_date, provider_npi, page_no
WINDOW transfer AS (PARTITION BY payment_batch_date, provider_npi)
"""

ACH_CONTROL_TOTALS = f"""
SELECT batch_date, count(DISTINCT provider_npi) AS entry_count, (sum({AMOUNT}) * 100)::BIGINT AS total_cents
FROM {_RECORDED_CLAIMS} GROUP BY ALL
"""

ACH_ENTRY_SEQUENCE = f"SELECT * EXCLUDE claim_ids FROM {entries_sql(_RECORDED_CLAIMS)}"

ACH_RECORD_ORDER = f"SELECT * FROM {file_lines_sql(_RECORDED_CLAIMS)}"
ACH_FILE_HEADER = f"{ACH_RECORD_ORDER} WHERE record_type = '1'"
ACH_BATCH_HEADER = f"{ACH_RECORD_ORDER} WHERE record_type = '5'"
ACH_ENTRY_RECORDS = f"{ACH_RECORD_ORDER} WHERE record_type = '6'"
ACH_BATCH_CONTROL = f"{ACH_RECORD_ORDER} WHERE record_type = '8'"
ACH_FILE_CONTROL = f"{ACH_RECORD_ORDER} WHERE record_type = '9'"

WRITE_ACH_FILES = (
    f"SELECT batch_date, line_no, line FROM {file_lines_sql(_RECORDED_CLAIMS)}"
)

BATCH_FILE_KEYS = """
SELECT claim_id, strftime(payment_batch_date, 'ach/%Y-%m-%d/EXAMPLE_ACH_%Y%m%d.ach') AS bank_file_key,
       strftime(payment_batch_date, 'confirmations/%Y-%m-%d/ACH_%Y%m%d_CONFIRM.json') AS confirmation_key,
       strftime(payment_batch_date, 'rejections/%Y-%m-%d/ACH_%Y%m%d_REJECT.json') AS rejection_key
FROM payments
"""
