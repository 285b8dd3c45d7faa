SELECT
    source_file, line_no, transaction_id, f[2] AS time_text, store_id, sku, sku_name,
    f[6] AS quantity_text, f[7] AS price_text
FROM {{staged_lines}}
WHERE field_count = 7
