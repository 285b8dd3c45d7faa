-- Every landed file with its size, header, rule and admission decision.
WITH files AS (
    SELECT file_name, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS file_size
    FROM landing_lines
    GROUP BY file_name
), contents AS (
    SELECT
        file_name,
        max(text) FILTER (place = 1) AS first_line,
        count(*) FILTER (place > 1 AND text != '') AS line_count
    FROM {{stripped_lines}}
    GROUP BY file_name
)
SELECT
    f.*,
    coalesce(first_line, '') AS header,
    coalesce(line_count, 0) AS data_lines,
    name_pattern,
    expected_cols,
    len(string_split(expected_cols, ','))::INT AS column_count,
    ends_with(f.file_name, '.csv') AS is_csv,
    coalesce(l.status = 'SUCCESS' AND l.file_size = f.file_size, false) AS is_loaded,
    CASE
        WHEN NOT is_csv THEN 'NOT_CSV'
        WHEN is_loaded THEN 'SKIPPED'
        WHEN name_pattern IS NULL THEN 'UNKNOWN_TYPE'
        WHEN header != expected_cols THEN 'BAD_HEADER'
        ELSE 'LOAD'
    END AS decision
FROM files f
LEFT JOIN contents c USING (file_name)
LEFT JOIN file_ingestion_log l USING (file_name)
LEFT JOIN file_schema_master r ON regexp_matches(f.file_name, '^(?:' || name_pattern || ')')
QUALIFY row_number() OVER (PARTITION BY f.file_name ORDER BY priority, name_pattern) = 1
