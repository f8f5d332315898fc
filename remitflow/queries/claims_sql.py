"""DuckDB reference SQL for the claim queries."""

from remitflow.queries.common_sql import (
    AMOUNT,
    HALF_EVEN,
    IS_LATEST_VERSION,
    LATEST_FIRST,
    IS_PAYABLE,
    sum_dollars,
    pending_batch_sql,
    routing_is_valid,
)

_UNPAID = "claim_id NOT IN (SELECT claim_id FROM payments)"

PENDING_PAYMENTS = f"SELECT * FROM {pending_batch_sql()}"

PENDING_CLAIM_COUNT = f"""
SELECT adjudicated_at::DATE AS adjudication_date, count(*) AS pending_rows, count(DISTINCT claim_id) AS pending_claims
FROM adjudications WHERE {IS_PAYABLE} AND adjudicated_at IS NOT NULL AND {_UNPAID} GROUP BY ALL
"""

DUPLICATE_CLAIMS = f"""
SELECT claim_id, count(*) AS staged_rows, count(DISTINCT row_id) AS adjudication_rows,
       count(DISTINCT version) AS distinct_versions, {sum_dollars(HALF_EVEN)} AS staged_amount
FROM (SELECT *, a AS version, row_number() OVER () AS row_id FROM adjudications a)
JOIN provider_accounts USING (provider_npi)
WHERE {IS_PAYABLE} AND adjudicated_at::DATE <= DATE '2024-03-29' AND {_UNPAID}
GROUP BY claim_id HAVING count(*) > 1
"""

LATEST_ADJUDICATION = f"""
SELECT *, count(*) OVER (PARTITION BY claim_id) AS version_count
FROM (SELECT DISTINCT * FROM adjudications) QUALIFY {IS_LATEST_VERSION}
"""

CLAIM_VERSION_HISTORY = f"""
SELECT claim_id, (row_number() OVER w)::INT AS version_no, adjudicated_at AS valid_from,
       lead(adjudicated_at) OVER w AS valid_to, valid_to IS NULL AS is_current, provider_npi, adjudication_decision,
       {AMOUNT}, ({AMOUNT}::DECIMAL(28, 4) - lag({AMOUNT}) OVER w)::DECIMAL(28, 4) AS amount_change
FROM (SELECT * FROM adjudications WHERE adjudicated_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY claim_id, adjudicated_at ORDER BY {LATEST_FIRST}) = 1)
WINDOW w AS (PARTITION BY claim_id ORDER BY adjudicated_at)
"""

VALIDATE_ADJUDICATIONS = f"""
WITH counts AS (
    SELECT claim_id,
           count(*) FILTER (member_id IS NULL) AS MISSING_MEMBER,
           count(*) FILTER (provider_npi IS NULL) AS MISSING_PROVIDER,
           count(*) FILTER (adjudicated_at IS NULL) AS MISSING_TIME,
           count(*) FILTER (NOT regexp_full_match(provider_npi, '[0-9]{{10}}')) AS BAD_NPI,
           count(*) FILTER (coalesce(adjudication_decision, '') = '') AS MISSING_DECISION,
           count(*) FILTER (NOT {IS_PAYABLE} AND upper(trim(adjudication_decision, ' ')) IN ('APPROVED', 'PARTIAL'))
               AS MISSPELLED_DECISION,
           count(*) FILTER ({IS_PAYABLE} AND {AMOUNT} IS NULL) AS MISSING_AMOUNT,
           count(*) FILTER ({IS_PAYABLE} AND {AMOUNT} < 0) AS NEGATIVE_AMOUNT,
           count(*) - count(DISTINCT a) AS REPEATED_ROW
    FROM adjudications a GROUP BY claim_id
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE claim_id) INTO NAME rule VALUE row_count) WHERE row_count > 0
UNION ALL
SELECT claim_id, 'TIED_VERSIONS', count(*)
FROM (SELECT * FROM (SELECT DISTINCT * FROM adjudications WHERE adjudicated_at IS NOT NULL)
      QUALIFY count(*) OVER (PARTITION BY claim_id, adjudicated_at) > 1)
GROUP BY claim_id
"""

VALIDATE_PROVIDER_ACCOUNTS = f"""
SELECT *, coalesce(regexp_full_match(provider_npi, '[0-9]{{10}}'), false) AS npi_ok,
       {routing_is_valid("routing_number")} AS routing_ok,
       coalesce(regexp_full_match(account_number, '[A-Za-z0-9-]{{1,17}}'), false) AS account_ok,
       count(provider_npi) OVER (PARTITION BY provider_npi) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM provider_accounts GROUP BY ALL)
"""

SCAN_TABLE = "SELECT * FROM adjudications"

PAYABLE_DECISIONS = f"SELECT * FROM adjudications WHERE {IS_PAYABLE}"

ADJUDICATED_AS_OF = (
    "SELECT * FROM adjudications WHERE adjudicated_at::DATE <= DATE '2024-03-29'"
)

UNPAID_CLAIMS = f"SELECT * FROM adjudications WHERE {_UNPAID}"

ATTACH_BANK_DETAILS = """
SELECT a.*, routing_number AS provider_routing_number, account_number AS provider_account_number
FROM adjudications a JOIN (
    SELECT * FROM provider_accounts
    QUALIFY row_number() OVER (PARTITION BY provider_npi ORDER BY routing_number, account_number) = 1
) USING (provider_npi)
"""

ROUND_PAYMENT = f"SELECT claim_id, {AMOUNT}, {HALF_EVEN} AS rounded FROM adjudications"

AMOUNT_TO_CENTS = (
    f"SELECT claim_id, {AMOUNT}, trunc({AMOUNT} * 100)::BIGINT AS cents FROM payments"
)
