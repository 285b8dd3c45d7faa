WITH calendar AS (
    SELECT
        store_id,
        unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
            AS business_date
    FROM fact_sales
    GROUP BY store_id
), days AS (
    SELECT
        store_id,
        business_date,
        coalesce(sum(price * quantity::BIGINT), 0)::DECIMAL(31, 2) AS revenue
    FROM calendar
    LEFT JOIN fact_sales USING (store_id, business_date)
    GROUP BY ALL
)
SELECT
    *,
    (sum(revenue) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(31, 2) AS revenue_7d,
    (revenue - lag(revenue, 7) OVER by_day)::DECIMAL(31, 2) AS week_change
FROM days
WINDOW by_day AS (PARTITION BY store_id ORDER BY business_date)
