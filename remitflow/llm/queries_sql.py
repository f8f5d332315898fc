"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, text, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), keyed AS (
    SELECT row_no, doc_id, md5(text) AS digest, line, place,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, doc_id, text, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), frequent AS (
    SELECT line_key, true AS goes
    FROM (SELECT DISTINCT line_key, doc_id, digest FROM keyed WHERE line_key <> '')
    GROUP BY line_key HAVING count(*) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent USING (line_key)
GROUP BY row_no, doc_id
"""
