-- The numbered data lines of every landed file.
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY place) AS line_no,
    text AS raw_line
FROM {{stripped_lines}}
WHERE place > 1 AND text != ''
