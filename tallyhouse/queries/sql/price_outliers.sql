WITH medians AS (
    SELECT sku, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM fact_sales
    WHERE sku != ''
    GROUP BY sku
)
SELECT
    transaction_id, store_id, sku, price, median_price,
    if(price > 3 * median_price, 'HIGH', 'LOW') AS direction
FROM fact_sales
JOIN medians USING (sku)
WHERE price > 3 * median_price OR 3 * price < median_price
