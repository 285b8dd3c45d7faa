WITH candidates AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY transaction_id) > 1
            OR transaction_id IN (SELECT transaction_id FROM fact_sales) AS clashes
    FROM {{staged_lines}}
    WHERE field_count = 7
)
SELECT
    source_file,
    count(line_no) AS candidate_rows,
    count(line_no) FILTER (sold_at IS NULL OR quantity IS NULL OR NOT is_number) AS null_rows,
    count(line_no) FILTER (length(sku) > 50) AS long_sku_rows,
    count(line_no) FILTER (is_number AND price IS NULL) AS overflow_rows,
    count(line_no) FILTER (clashes) AS key_clash_rows,
    greatest(null_rows, long_sku_rows, overflow_rows, key_clash_rows) = 0 AS publishable
FROM (SELECT DISTINCT source_file FROM stg_raw_lines)
LEFT JOIN candidates USING (source_file)
GROUP BY source_file
