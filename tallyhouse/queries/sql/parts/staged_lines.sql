-- Every staged line, checked and with its file's date.
WITH lines AS (
    SELECT s.*, file_date, 7 AS expected
    FROM stg_raw_lines s
    LEFT JOIN {{file_dates}} d ON d.file_name = s.source_file
)
SELECT * FROM {{checked_lines}}
