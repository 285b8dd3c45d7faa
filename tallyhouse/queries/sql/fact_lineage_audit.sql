WITH sales AS {{staged_sales}}, traced AS (
    SELECT * FROM {{facts}} SEMI JOIN stg_raw_lines USING (source_file)
)
SELECT source_file, transaction_id, 'NO_LINE' AS finding
FROM traced
ANTI JOIN sales USING (source_file, transaction_id)
UNION
SELECT source_file, transaction_id, 'DIFFERS'
FROM (SELECT * FROM traced SEMI JOIN sales USING (source_file, transaction_id))
ANTI JOIN sales
    USING (source_file, transaction_id, sold_at, store_id, sku, sku_name, quantity, price)
UNION
SELECT source_file, transaction_id, 'LOST'
FROM sales
WHERE source_file IN (SELECT file_name FROM file_ingestion_log WHERE status = 'SUCCESS')
    AND transaction_id NOT IN (SELECT transaction_id FROM fact_sales)
