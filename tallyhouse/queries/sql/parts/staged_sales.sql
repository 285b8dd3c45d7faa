-- The sales on the valid staged lines.
SELECT
    source_file, line_no, transaction_id, sold_at, business_date, store_id, sku,
    upper(sku_name) AS sku_name, quantity, price
FROM {{staged_lines}}
WHERE error_reason IS NULL
