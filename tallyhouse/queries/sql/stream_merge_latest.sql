SELECT
    transaction_id, sold_at, business_date, store_id, sku, sku_name, quantity, price, source_file,
    line_count
FROM {{staged_winners}}
