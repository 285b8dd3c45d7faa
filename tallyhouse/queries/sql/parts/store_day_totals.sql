-- Totals the relation `sales` per store and business date.
SELECT
    store_id,
    business_date,
    sum(price * quantity::BIGINT)::DECIMAL(31, 2) AS total_revenue,
    count(*) AS total_transactions,
    sum(quantity)::BIGINT AS total_units
FROM sales
GROUP BY ALL
