SELECT
    transaction_id, sold_at, business_date, store_id, sku, sku_name, quantity, price, source_file,
    CASE WHEN is_stored THEN 'KEPT' WHEN id_is_stored THEN 'UPDATED' ELSE 'INSERTED' END AS action
FROM {{staged_versions}}
WHERE place = 1
