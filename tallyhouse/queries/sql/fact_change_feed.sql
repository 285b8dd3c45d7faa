SELECT
    CASE WHEN is_stored THEN 'UPDATE_BEFORE' WHEN id_is_stored THEN 'UPDATE_AFTER' ELSE 'INSERT' END
        AS change_type,
    transaction_id, sold_at, business_date, store_id, sku, sku_name, quantity, price, source_file
FROM {{staged_versions}}
WHERE if(is_stored, place > 1, place = 1)
