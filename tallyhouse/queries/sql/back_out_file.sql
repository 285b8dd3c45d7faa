WITH versions AS {{staged_versions}}, runners_up AS (
    SELECT * FROM versions
    WHERE source_file != 'sales_day_73.csv'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1
)
SELECT
    transaction_id,
    if(r.sold_at IS NULL, 'DELETED', 'RESTORED') AS action,
    r.sold_at, r.store_id, r.quantity, r.price, r.source_file
FROM versions v
LEFT JOIN runners_up r USING (transaction_id)
WHERE v.place = 1 AND v.source_file = 'sales_day_73.csv'
