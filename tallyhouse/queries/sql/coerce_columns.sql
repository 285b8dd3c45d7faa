SELECT source_file, line_no, transaction_id, sold_at, store_id, sku, sku_name, quantity, price
FROM {{staged_lines}}
WHERE field_count = 7
