WITH sales AS (SELECT * FROM fact_sales)
SELECT * FROM {{store_day_totals}} ORDER BY store_id, business_date
