"""DuckDB SQL equivalents of the jobs in ``queries`` that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL)
            AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
