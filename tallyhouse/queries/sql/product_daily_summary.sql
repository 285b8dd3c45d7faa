SELECT
    sku,
    business_date,
    sum(price * quantity::BIGINT)::DECIMAL(31, 2) AS total_revenue,
    count(*) AS total_transactions,
    sum(quantity)::BIGINT AS total_units,
    count(DISTINCT store_id) AS store_count,
    min(price) AS min_price,
    max(price) AS max_price
FROM fact_sales
GROUP BY ALL
