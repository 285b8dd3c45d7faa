WITH well_formed AS (
    SELECT *, count(error_reason) OVER (PARTITION BY store_id, error_reason) AS reason_lines
    FROM {{staged_lines}}
    WHERE field_count = 7
)
SELECT
    store_id,
    count(*) AS line_count,
    count(error_reason) AS error_count,
    error_count / line_count AS error_rate,
    count(*) FILTER (error_reason IS NULL AND business_date != file_date) AS late_count,
    first(error_reason ORDER BY reason_lines DESC, error_reason) AS top_reason
FROM well_formed
GROUP BY store_id
