WITH lags AS (
    SELECT
        business_date,
        (processed_at::DATE - business_date)::INT AS lag_days,
        count(*) AS transactions,
        sum(price * quantity::BIGINT)::DECIMAL(31, 2) AS revenue
    FROM {{facts}}
    GROUP BY ALL
)
SELECT
    *,
    sum(transactions) OVER (PARTITION BY business_date ORDER BY lag_days)
        / sum(transactions) OVER (PARTITION BY business_date) AS cumulative_share
FROM lags
