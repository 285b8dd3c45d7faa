WITH files AS (
    SELECT f.*, l.file_size AS old_size, l.row_count AS old_rows, header = expected_cols AS loads
    FROM {{landed_files}} f
    JOIN file_ingestion_log l USING (file_name)
    WHERE decision IN ('LOAD', 'BAD_HEADER') AND l.status = 'SUCCESS'
), delivered AS (
    SELECT source_file, transaction_id, max(sold_at) AS latest
    FROM {{landed_lines}}
    WHERE error_reason IS NULL
    GROUP BY ALL
), orphans AS (
    SELECT source_file AS file_name, count(*) AS orphan_count
    FROM fact_sales
    ANTI JOIN delivered USING (source_file, transaction_id)
    GROUP BY source_file
)
SELECT
    file_name,
    old_size,
    file_size AS new_size,
    if(loads, 'SUCCESS', 'FAILED') AS status,
    old_rows,
    if(loads, data_lines, 0) AS new_rows,
    count(latest) FILTER (sold_at IS NULL) AS new_ids,
    count(latest) FILTER (latest > sold_at) AS newer_ids,
    count(latest) FILTER (latest <= sold_at) AS ignored_ids,
    if(loads, coalesce(orphan_count, 0), 0) AS orphan_facts
FROM files
LEFT JOIN orphans USING (file_name)
LEFT JOIN delivered d ON d.source_file = file_name
LEFT JOIN {{facts}} USING (transaction_id)
GROUP BY ALL
