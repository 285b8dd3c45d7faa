WITH ranked AS (
    SELECT
        *,
        (sold_at, store_id, sku, sku_name, quantity, price) AS content,
        sold_at = max(sold_at) OVER (PARTITION BY transaction_id) AS is_latest,
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY sold_at DESC, source_file, line_no
        ) AS place
    FROM {{staged_sales}}
)
SELECT
    transaction_id,
    count(*) AS line_count,
    count(DISTINCT source_file) AS file_count,
    CASE
        WHEN count(DISTINCT content) = 1 THEN 'REPEAT'
        WHEN count(DISTINCT content) FILTER (is_latest) > 1 THEN 'CONFLICT'
        ELSE 'CORRECTION'
    END AS kind,
    (sum(price * quantity::BIGINT) FILTER (place > 1))::DECIMAL(31, 2) AS dropped_revenue
FROM ranked
GROUP BY transaction_id
HAVING count(*) > 1
