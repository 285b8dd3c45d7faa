WITH RECURSIVE names AS (
    SELECT DISTINCT sku, sku_name FROM fact_sales WHERE sku != '' AND sku_name != ''
), revenues AS (
    SELECT sku AS reached, sum(price * quantity::BIGINT) AS revenue
    FROM fact_sales
    WHERE sku != ''
    GROUP BY sku
), reach AS (
    SELECT reached AS sku, reached FROM revenues
    UNION
    SELECT reach.sku, b.sku
    FROM reach
    JOIN names a ON a.sku = reached
    JOIN names b USING (sku_name)
)
SELECT
    sku,
    min(reached) AS group_sku,
    count(*) AS group_size,
    sum(revenue)::DECIMAL(31, 2) AS group_revenue
FROM reach
JOIN revenues USING (reached)
GROUP BY sku
