SELECT
    source_file,
    coalesce(error_reason, 'VALID') AS outcome,
    count(*) AS line_count,
    min(line_no) AS first_line_no
FROM {{staged_lines}}
GROUP BY ALL
