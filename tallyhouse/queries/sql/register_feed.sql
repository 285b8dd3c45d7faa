WITH accepted AS (
    SELECT DISTINCT ON (name_pattern) *
    FROM feed_rule_requests
    ANTI JOIN file_schema_master USING (name_pattern)
    WHERE name_pattern IS NOT NULL AND expected_cols IS NOT NULL
    ORDER BY request_id
), rules AS (
    SELECT name_pattern, expected_cols, description, priority, false AS is_new
    FROM file_schema_master
    UNION ALL
    SELECT
        name_pattern, expected_cols, description,
        (
            (SELECT coalesce(max(priority), 0) FROM file_schema_master)
                + row_number() OVER (ORDER BY request_id)
        )::INT,
        true
    FROM accepted
), taken AS (
    SELECT DISTINCT ON (file_name) file_name, name_pattern
    FROM (SELECT DISTINCT file_name FROM landing_lines WHERE ends_with(file_name, '.csv'))
    JOIN rules ON regexp_matches(file_name, '^(?:' || name_pattern || ')')
    ORDER BY priority, name_pattern
)
SELECT rules.*, count(file_name) AS landed_files
FROM rules
LEFT JOIN taken USING (name_pattern)
GROUP BY ALL
