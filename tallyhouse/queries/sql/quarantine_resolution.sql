WITH rejected AS (
    SELECT
        id, source_file, error_reason,
        nullif(trim(split_part(raw_data, ',', 1), ' '), '') AS transaction_id
    FROM error_quarantine
)
SELECT
    *,
    CASE
        WHEN transaction_id IS NULL THEN 'NO_ID'
        WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'LOADED'
        WHEN transaction_id IN (SELECT transaction_id FROM {{staged_sales}}) THEN 'STAGED'
        ELSE 'OPEN'
    END AS state
FROM rejected
