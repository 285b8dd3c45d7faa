WITH contents AS (
    SELECT file_name, list(raw_line ORDER BY line_no) AS content
    FROM {{data_lines}}
    GROUP BY file_name
)
SELECT
    unnest(list(file_name)) AS file_name,
    min(file_name) AS first_file,
    count(*) AS copies,
    len(content) AS line_count
FROM contents
GROUP BY content
HAVING count(*) > 1
