WITH latest AS (
    SELECT max(business_date) AS day FROM fact_sales
), calendar AS (
    SELECT
        store_id,
        unnest(generate_series(min(business_date), (FROM latest), INTERVAL 1 DAY))::DATE
            AS business_date
    FROM fact_sales
    GROUP BY store_id
), silent AS (
    SELECT
        *,
        business_date - (row_number() OVER (PARTITION BY store_id ORDER BY business_date))::INT
            AS stretch
    FROM calendar
    ANTI JOIN fact_sales USING (store_id, business_date)
)
SELECT
    store_id,
    min(business_date) AS gap_start,
    max(business_date) AS gap_end,
    count(*)::INT AS gap_days,
    max(business_date) = (FROM latest) AS is_open
FROM silent
GROUP BY store_id, stretch
