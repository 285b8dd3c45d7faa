SELECT
    ['store_month', 'store', 'month', 'total'][grouping(store_id, month_start) + 1] AS level,
    store_id,
    month_start,
    coalesce(sum(price * quantity::BIGINT), 0)::DECIMAL(31, 2) AS total_revenue,
    count(*) AS total_transactions,
    coalesce(sum(quantity), 0)::BIGINT AS total_units
FROM (SELECT *, date_trunc('month', business_date)::DATE AS month_start FROM fact_sales)
GROUP BY CUBE (store_id, month_start)
