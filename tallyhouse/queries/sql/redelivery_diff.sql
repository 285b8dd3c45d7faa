WITH sides AS (
    SELECT source_file, raw_line, true AS is_staged FROM stg_raw_lines
    UNION ALL
    SELECT file_name, raw_line, false FROM {{data_lines}}
)
SELECT
    source_file,
    raw_line,
    count(*) FILTER (is_staged) AS staged_count,
    count(*) FILTER (NOT is_staged) AS landed_count,
    is_loaded AS would_skip
FROM sides
JOIN {{landed_files}} ON file_name = source_file
WHERE source_file IN (SELECT source_file FROM stg_raw_lines)
GROUP BY source_file, raw_line, is_loaded
HAVING staged_count != landed_count
