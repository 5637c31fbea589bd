"""DuckDB reference SQL for testing the corpus queries that can be expressed in plain SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

COMMON_LINE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS owner
    FROM keyed
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, coalesce(doc_id = owner, true) AS stays FROM keyed LEFT JOIN common USING (key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
