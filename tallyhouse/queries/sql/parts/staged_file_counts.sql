-- The run-log counts of each staged file.
SELECT
    source_file,
    count(*) AS raw_count,
    count(*) - count(error_reason) AS valid_count,
    count(error_reason) AS error_count,
    valid_count - count(DISTINCT transaction_id) FILTER (error_reason IS NULL) AS duplicate_count,
    count(*) FILTER (error_reason IS NULL AND business_date != file_date) AS late_record_count
FROM {{staged_lines}}
GROUP BY source_file
