"""DuckDB reference queries, written independently of the Spark code to validate its results."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT
        doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranked = 1 AS kept,
    sha256(content) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT
    doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept,
    count(*) AS group_size
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

WARC_ROUND_TRIP = r"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), planned AS (
    SELECT *, if(
        strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL
    ) AS refers_to
    FROM payloads
)
SELECT
    page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM planned
"""
