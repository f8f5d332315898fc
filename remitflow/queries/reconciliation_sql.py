"""DuckDB SQL for the expected results of the reconciliation queries."""

from itertools import pairwise, starmap

from remitflow.queries.common_sql import (
    AMOUNT,
    CLAIM_LINES,
    GL_ENTRIES,
    IS_ACTIVE,
    answered,
    sum_at_ledger_precision,
    sum_dollars,
    variance_report_sql,
)
from remitflow.queries.variances_sql import CLAIM_GL_MATCH

_REPORT_COLUMNS = (
    "payment_date, provider_npi, paid_amount, gl_amount, variance_usd, status"
)
_VARIANCE_CENTS = "(round_even(variance_usd, 2) * 100)::BIGINT"
_MESSAGE = f"""
    CASE status WHEN 'ALERT' THEN 'LARGE VARIANCE' ELSE 'Variance' END || ' for NPI ' || coalesce(provider_npi, 'None')
    || printf(': $%,d.%02d — ', {_VARIANCE_CENTS} // 100, {_VARIANCE_CENTS} % 100)
    || CASE status WHEN 'ALERT' THEN 'escalate to Finance' ELSE 'flagged for Finance review' END AS message"""

READ_GL_ENTRIES = f"SELECT * FROM {GL_ENTRIES}"


def _build_load_sql(since: str, clock: str) -> str:
    is_fetched = f"page_id IN (SELECT page_id FROM gl_pages WHERE fetched_at < TIMESTAMP '{clock}')"
    is_new = f"{is_fetched} AND page_id IN (SELECT page_id FROM gl_pages WHERE fetched_at >= TIMESTAMP '{since}')"
    is_malformed = "json_type(CASE WHEN json_valid(body) THEN body END, '$.items') IS DISTINCT FROM 'ARRAY'"
    return f"""
    SELECT TIMESTAMP '{clock}' AS loaded_at, accounting_date, new_lines, stored_lines,
           {sum_at_ledger_precision("gl_amount")} AS gl_amount, coalesce(sum(variance_usd), 0)::DECIMAL(35, 6) AS variance_usd,
           count(*) FILTER (status <> 'MATCHED') AS exception_count,
           (SELECT count(DISTINCT page_id) FROM gl_pages WHERE {is_new} AND {is_malformed}) AS quarantined_pages
    FROM (SELECT accounting_date, count(*) FILTER ({is_new}) AS new_lines, count(*) AS stored_lines
          FROM {GL_ENTRIES} WHERE {is_fetched} GROUP BY accounting_date)
    LEFT JOIN {variance_report_sql(seen=is_fetched)} ON payment_date = accounting_date
    WHERE new_lines > 0 GROUP BY accounting_date, new_lines, stored_lines"""


GL_ENTRIES_INCREMENTAL = " UNION ALL ".join(
    starmap(
        _build_load_sql,
        pairwise(["-infinity", "2024-03-01", "2024-03-29", "2024-04-15"]),
    )
)

GL_CORRECTING_JOURNAL = f"""
WITH lines AS {CLAIM_LINES}, postings AS (
    SELECT claim_id, provider_npi, 0 AS due, entered_debit - entered_credit AS posted
    FROM lines SEMI JOIN payments USING (claim_id)
    UNION ALL
    SELECT m.claim_id, provider_npi, 0, entered_debit - entered_credit
    FROM lines JOIN ({CLAIM_GL_MATCH}) m USING (page_id, position) WHERE match_type = 'AMOUNT'
    UNION ALL
    SELECT claim_id, provider_npi, if({IS_ACTIVE}, {AMOUNT}, 0), 0 FROM {answered()}
)
SELECT *, greatest(due_amount - posted_amount, 0)::DECIMAL(35, 6) AS entered_debit,
       greatest(posted_amount - due_amount, 0)::DECIMAL(35, 6) AS entered_credit,
       ((row_number() OVER (ORDER BY claim_id, provider_npi) + 499) // 500)::INT AS page_no
FROM (SELECT claim_id, provider_npi, sum(due)::DECIMAL(18, 2) AS due_amount, {sum_at_ledger_precision("posted")} AS posted_amount
      FROM postings GROUP BY ALL)
WHERE abs(due_amount - posted_amount) > 1
"""

GL_FETCH_COMPLETENESS = """
SELECT fetch_id, min(request_date) AS request_date, count(*) AS page_count, max(page_no) AS last_page_no,
       greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (page_no >= 1) AS missing_pages,
       count(*) FILTER (NOT good) AS bad_pages,
       coalesce(sum(json_array_length(document, '$.items')) FILTER (good), 0)::BIGINT AS line_count,
       missing_pages = 0 AND bad_pages = 0 AND bool_and(has_more = (page_no < last)) AS is_complete
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document, max(page_no) OVER (PARTITION BY fetch_id) AS last,
             coalesce(json_type(document, '$.items') = 'ARRAY', false) AS good,
             coalesce((document ->> 'hasMore') = 'true', false) AS has_more
      FROM (SELECT DISTINCT * FROM gl_pages))
GROUP BY fetch_id
"""

GL_REFETCH_PLAN = f"""
SELECT request_date, count(*) AS fetch_count, count(*) FILTER (NOT is_complete) AS incomplete_fetches,
       sum(missing_pages + bad_pages)::BIGINT AS lost_pages,
       (sum(greatest(last_page_no, 1)) FILTER (NOT is_complete))::BIGINT AS requests, (requests + 99) // 100 AS minutes
FROM ({GL_FETCH_COMPLETENESS}) GROUP BY request_date HAVING NOT bool_and(is_complete)
"""

GL_RECONCILIATION_JOB = f"""
SELECT {_REPORT_COLUMNS}, TIMESTAMP '2024-03-29 12:00:00' AS reconciled_at
FROM {variance_report_sql()} WHERE payment_date = DATE '2024-03-28'
"""

VARIANCE_REPORT_RERUN = f"""
WITH redone AS (
    SELECT {_REPORT_COLUMNS}, TIMESTAMP '2024-04-15' AS reconciled_at FROM {variance_report_sql()}
    WHERE payment_date BETWEEN DATE '2024-03-18' AND DATE '2024-03-28' AND status <> 'MATCHED'
)
SELECT * FROM redone
UNION ALL
SELECT {_REPORT_COLUMNS}, TIMESTAMP '2024-03-25'
FROM {variance_report_sql(seen="page_id IN (SELECT page_id FROM gl_pages WHERE fetched_at < TIMESTAMP '2024-03-25')")}
WHERE payment_date NOT IN (SELECT payment_date FROM redone)
"""

RECONCILE = f"SELECT * FROM {variance_report_sql()}"

RECONCILE_WITH_SETTLED = f"SELECT * FROM {variance_report_sql(IS_ACTIVE)}"

VARIANCE_EXCEPTIONS = f"SELECT {_REPORT_COLUMNS}, {_MESSAGE} FROM {variance_report_sql()} WHERE variance_usd > 1"

RECONCILIATION_SUMMARY = f"""
SELECT payment_date, status, count(*) AS provider_count, sum(claim_count)::BIGINT AS claim_count,
       {sum_dollars("paid_amount")} AS paid_amount, {sum_at_ledger_precision("gl_amount")} AS gl_amount,
       sum(variance_usd)::DECIMAL(35, 6) AS variance_usd
FROM {variance_report_sql()} GROUP BY payment_date, status
"""

SUBMITTED_PAYMENTS = "SELECT * FROM payments WHERE payment_status = 'SUBMITTED'"

CLAIM_PAYMENT_GL_LINES = f"SELECT * EXCLUDE claim_id FROM {CLAIM_LINES}"

PROVIDER_PAID_TOTALS = f"""
SELECT payment_batch_date AS payment_date, provider_npi, count(*) AS claim_count, {sum_dollars(AMOUNT)} AS paid_amount
FROM ({SUBMITTED_PAYMENTS}) GROUP BY ALL
"""

PROVIDER_GL_TOTALS = f"""
SELECT accounting_date AS payment_date, provider_npi, count(*) AS gl_line_count, {sum_at_ledger_precision("entered_debit")} AS gl_amount
FROM {CLAIM_LINES} GROUP BY ALL
"""

MATCH_PROVIDER_TOTALS = (
    f"SELECT * EXCLUDE (variance_usd, status) FROM {variance_report_sql()}"
)
RECONCILED_PROVIDERS = f"SELECT payment_date, provider_npi FROM {variance_report_sql()}"
ABSOLUTE_VARIANCE = (
    f"SELECT payment_date, provider_npi, variance_usd FROM {variance_report_sql()}"
)
CLASSIFY_VARIANCE = (
    f"SELECT payment_date, provider_npi, status FROM {variance_report_sql()}"
)
VARIANCE_MESSAGES = f"SELECT payment_date, provider_npi, {_MESSAGE} FROM {variance_report_sql(IS_ACTIVE)} WHERE variance_usd > 1"
WRITE_VARIANCE_REPORT = f"SELECT {_REPORT_COLUMNS}, TIMESTAMP '2024-04-15' AS reconciled_at FROM {variance_report_sql()}"
