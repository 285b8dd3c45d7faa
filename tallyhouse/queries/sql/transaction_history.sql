WITH instants AS (
    SELECT DISTINCT ON (transaction_id, sold_at) * FROM {{staged_versions}} ORDER BY place
)
SELECT
    transaction_id,
    row_number() OVER in_time AS version_no,
    sold_at AS valid_from,
    lead(sold_at) OVER in_time AS valid_to,
    store_id, sku, quantity, price, source_file
FROM instants
WINDOW in_time AS (PARTITION BY transaction_id ORDER BY sold_at)
