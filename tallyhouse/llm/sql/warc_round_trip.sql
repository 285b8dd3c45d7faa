WITH page AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS original_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id < original_id AS is_revisit FROM page
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original_id END AS refers_to
FROM marked
