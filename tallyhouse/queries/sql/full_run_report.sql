WITH files AS (
    SELECT file_name
    FROM {{landed_files}}
    WHERE regexp_full_match(file_name, 'sales_day_\d+\.csv')
        AND header = 'transaction_id,timestamp,store_id,sku,sku_name,quantity,price'
), lines AS (
    SELECT *, 7 AS expected FROM {{data_lines}} LEFT JOIN {{file_dates}} USING (file_name)
)
SELECT
    coalesce(files.file_name, 'TOTAL') AS source_file,
    count(line_no) AS raw_count,
    count(line_no) - count(error_reason) AS valid_count,
    count(error_reason) AS error_count,
    count(DISTINCT transaction_id) FILTER (error_reason IS NULL) AS clean_count,
    valid_count - clean_count AS duplicate_count,
    count(*) FILTER (error_reason IS NULL AND business_date != file_date) AS late_count
FROM files
LEFT JOIN {{checked_lines}} USING (file_name)
GROUP BY ROLLUP (files.file_name)
