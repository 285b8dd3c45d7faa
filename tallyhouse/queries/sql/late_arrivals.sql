SELECT
    source_file, line_no, transaction_id, file_date, business_date,
    (file_date - business_date)::INT AS days_late
FROM {{staged_lines}}
WHERE error_reason IS NULL AND file_date != business_date
