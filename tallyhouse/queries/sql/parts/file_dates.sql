-- The date of every daily file's name that occurs anywhere.
WITH names AS (
    SELECT file_name FROM landing_lines
    UNION SELECT file_name FROM file_ingestion_log
    UNION SELECT source_file FROM stg_raw_lines
    UNION SELECT source_file FROM fact_sales
), numbered AS (
    SELECT file_name, try_cast(regexp_extract(file_name, '^sales_day_(\d+)\.csv$', 1) AS INT) AS n
    FROM names
)
SELECT file_name, DATE '2025-12-31' + n AS file_date
FROM numbered
WHERE n <= DATE '9999-12-31' - DATE '2025-12-31'
