"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

The reference SQL is deliberately naive. It uses plain joins and sorts whole groups where the Spark jobs
apply optimizations, so that it provides an independent check of their results.
"""

AMOUNT = "final_payment_amount_usd"
IS_PAYABLE = "adjudication_decision IN ('APPROVED', 'PARTIAL')"
IS_ACTIVE = "payment_status IN ('SUBMITTED', 'SETTLED')"
RETURNED = "payment_status IN ('REJECTED', 'REVERSED')"
HALF_EVEN = f"round_even({AMOUNT}, 2)::DECIMAL(18, 2)"
HALF_UP = f"round({AMOUNT}, 2)::DECIMAL(18, 2)"
LATEST_FIRST = f"adjudicated_at DESC NULLS LAST, {AMOUNT}, provider_npi, member_id, adjudication_decision, network_status"
CAN_BE_PAID = f"coalesce({AMOUNT} IS NOT NULL AND account_number IS NOT NULL AND length(routing_number) >= 9, false)"
IS_LATEST_VERSION = (
    f"row_number() OVER (PARTITION BY claim_id ORDER BY {LATEST_FIRST}) = 1"
)


def sum_dollars(expression: str, where: str = "true") -> str:
    """Return SQL for a sum with two decimal places, defaulting to 0 if no rows match."""
    return f"coalesce(sum({expression}) FILTER ({where}), 0)::DECIMAL(28, 2)"


def sum_at_ledger_precision(expression: str, where: str = "true") -> str:
    """Return SQL for a sum at ledger precision, defaulting to 0 if no rows match."""
    return f"coalesce(sum({expression}) FILTER ({where}), 0)::DECIMAL(34, 6)"


def month_of(expression: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {expression})::DATE"


def iso_date(expression: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd date, yielding null for any other input."""
    pattern = r"\d{4}-\d{2}-\d{2}"
    return f"CASE WHEN regexp_full_match({expression}, '{pattern}') THEN try_cast({expression} AS DATE) END"


def weekdays_after(start: str, end: str) -> str:
    """Return SQL that lists the business days from `start` (exclusive) to `end` (inclusive)."""
    days = f"list_transform(generate_series(1, {end} - {start}), lambda n: {start} + n::INT)"
    return f"list_filter({days}, lambda d: isodow(d) <= 5)"


def routing_is_valid(expression: str) -> str:
    """Return a SQL predicate that checks a routing number has nine digits and a valid checksum."""
    digits = f"list_transform(range(1, 10), lambda i: try_cast(({expression})[i] AS INT) * [3, 7, 1][(i - 1) % 3 + 1])"
    return f"coalesce(regexp_full_match({expression}, '[0-9]{{9}}') AND list_sum({digits}) % 10 = 0, false)"


def age_band(days: str) -> str:
    """Return SQL that maps a number of days to its aging bucket."""
    return f"""CASE WHEN {days} <= 7 THEN '0-7' WHEN {days} <= 30 THEN '8-30'
                    WHEN {days} <= 60 THEN '31-60' ELSE '61+' END"""


def selected_claims_sql(
    day: str = "2024-03-29", versions: str = "adjudications"
) -> str:
    """Return SQL that selects one version and account per unpaid claim for a batch date, before validation."""
    return f"""(
    SELECT * FROM {versions} JOIN provider_accounts USING (provider_npi)
    WHERE {IS_PAYABLE} AND adjudicated_at::DATE <= DATE '{day}' AND claim_id NOT IN (SELECT claim_id FROM payments)
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {LATEST_FIRST}, routing_number, account_number) = 1
)"""


def pending_batch_sql(day: str = "2024-03-29", versions: str = "adjudications") -> str:
    """Return SQL for a date's priced batch, treating only claims in the payments table as already paid."""
    return f"""(
    SELECT claim_id, member_id, provider_npi, {HALF_EVEN} AS {AMOUNT}, adjudication_decision, network_status,
           routing_number AS provider_routing_number, account_number AS provider_account_number
    FROM {selected_claims_sql(day, versions)} WHERE {CAN_BE_PAID}
)"""


def variance_report_sql(
    payment_filter: str = "payment_status = 'SUBMITTED'", seen: str = "true"
) -> str:
    """Return SQL for the all-dates variance report, filtering payments by `payment_filter` and GL lines by `seen`."""
    return f"""(
    SELECT *,
           CASE WHEN variance_usd > 10000 THEN 'ALERT' WHEN variance_usd > 1 THEN 'REVIEW' ELSE 'MATCHED' END AS status
    FROM (
        SELECT coalesce(p.day, g.day) AS payment_date, coalesce(p.provider_npi, g.provider_npi) AS provider_npi,
               coalesce(p.n, 0) AS claim_count, coalesce(g.n, 0) AS gl_line_count,
               coalesce(p.amount, 0)::DECIMAL(28, 2) AS paid_amount, coalesce(g.amount, 0)::DECIMAL(34, 6) AS gl_amount,
               abs(paid_amount - gl_amount)::DECIMAL(35, 6) AS variance_usd
        FROM (SELECT payment_batch_date AS day, provider_npi, count(*) AS n, sum({AMOUNT}) AS amount
              FROM payments WHERE {payment_filter} GROUP BY ALL) p
        FULL JOIN (SELECT accounting_date AS day, provider_npi, count(*) AS n, sum(entered_debit) AS amount
                   FROM {CLAIM_LINES} WHERE {seen} GROUP BY ALL) g
        ON p.day = g.day AND p.provider_npi IS NOT DISTINCT FROM g.provider_npi
    )
)"""


def _explode_json_array(documents: str, path: str) -> str:
    return f"""(
    SELECT * EXCLUDE (body, elements), unnest(elements) AS element,
           (generate_subscripts(elements, 1) - 1)::INT AS position
    FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.{path}[*]') AS elements
          FROM (SELECT DISTINCT * FROM {documents}))
)"""


LATEST_VERSIONS = f"(SELECT * FROM adjudications QUALIFY {IS_LATEST_VERSION})"

IS_CURRENT_RECORD = """row_number() OVER (
    PARTITION BY claim_id, payment_batch_date
    ORDER BY recorded_at DESC, ach_batch_id, payment_status, settlement_date, rejection_reason) = 1"""

CURRENT_RECORDS = f"(SELECT * FROM payment_records QUALIFY {IS_CURRENT_RECORD})"

LATEST_GL_STATUSES = """(
    SELECT * FROM gl_claim_status QUALIFY row_number() OVER (
        PARTITION BY claim_id, ach_batch_id
        ORDER BY gl_posting_date DESC NULLS LAST, gl_reconciliation_status, variance_amount_usd) = 1
)"""

BANKS = "(SELECT provider_npi, min(routing_number) AS routing_number FROM provider_accounts GROUP BY ALL)"

RESPONSES = f"""(
    SELECT file_id, position, {iso_date("regexp_extract(file_key, '^[a-z]+/([^/]*)/', 1)")} AS batch_date, received_at,
           element ->> 'claim_id' AS claim_id, file_key LIKE 'rejections/%' AS is_rejection,
           CASE WHEN NOT is_rejection THEN {iso_date("(element ->> 'settlement_date')")} END AS settlement_date,
           CASE WHEN is_rejection THEN coalesce(element ->> 'rejection_code', 'UNKNOWN') END AS rejection_code
    FROM (
        FROM {_explode_json_array("response_files WHERE file_key LIKE 'confirmations/%'", "settled_claims")}
        UNION ALL
        FROM {_explode_json_array("response_files WHERE file_key LIKE 'rejections/%'", "rejected_claims")}
    )
    WHERE batch_date IS NOT NULL AND claim_id IS NOT NULL
)"""

GL_ENTRIES = f"""(
    SELECT page_id, position, {iso_date("(element ->> 'accountingDate')")} AS accounting_date,
           element ->> 'description' AS description, element ->> 'reference3' AS provider_npi,
           coalesce(try_cast(element ->> 'enteredDebit' AS DECIMAL(24, 6)), 0) AS entered_debit,
           coalesce(try_cast(element ->> 'enteredCredit' AS DECIMAL(24, 6)), 0) AS entered_credit
    FROM {_explode_json_array("gl_pages", "items")}
)"""

CLAIM_LINES = f"""(
    SELECT *, string_split(description, ' ')[3] AS claim_id FROM {GL_ENTRIES}
    WHERE accounting_date IS NOT NULL AND starts_with(description, 'CLAIM PAYMENT')
)"""


def answered(payments: str = "payments", kinds: str = "true") -> str:
    """Return SQL that applies each payment's latest confirmation and latest rejection matching the `kinds` filter."""
    return f"""(
    WITH last AS (
        SELECT * FROM {RESPONSES} WHERE {kinds} QUALIFY row_number() OVER (
            PARTITION BY claim_id, batch_date, is_rejection ORDER BY received_at DESC, file_id DESC, position DESC) = 1
    )
    SELECT p.* REPLACE (
        CASE WHEN r.claim_id IS NOT NULL THEN 'REJECTED' WHEN c.claim_id IS NOT NULL THEN 'SETTLED'
             ELSE p.payment_status END AS payment_status,
        CASE WHEN c.claim_id IS NULL THEN p.settlement_date ELSE c.settlement_date END AS settlement_date,
        coalesce(r.rejection_code, p.rejection_reason) AS rejection_reason)
    FROM {payments} p
    LEFT JOIN (FROM last WHERE NOT is_rejection) c ON c.claim_id = p.claim_id AND c.batch_date = p.payment_batch_date
    LEFT JOIN (FROM last WHERE is_rejection) r ON r.claim_id = p.claim_id AND r.batch_date = p.payment_batch_date
)"""
