SELECT
    store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, sku))::INT AS product_rank,
    sku,
    revenue,
    units
FROM (
    SELECT
        store_id,
        sku,
        sum(price * quantity::BIGINT)::DECIMAL(31, 2) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM fact_sales
    WHERE sku != ''
    GROUP BY ALL
)
QUALIFY product_rank <= 5
