-- The fact table after the pending landed files have been loaded.
SELECT
    transaction_id, sold_at, business_date, store_id, sku, sku_name, quantity, price, source_file
FROM (
    SELECT *, true AS is_stored FROM {{facts}}
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{landed_lines}}
    WHERE decision = 'LOAD' AND error_reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY sold_at DESC, is_stored DESC, source_file, line_no
) = 1
