SELECT
    sku,
    first(sku_name ORDER BY sold_at DESC, sku_name) AS current_name,
    count(DISTINCT sku_name) AS name_count,
    min(business_date) AS first_date,
    max(business_date) AS last_date,
    count(*) AS transactions
FROM fact_sales
WHERE sku != ''
GROUP BY sku
