-- The stored facts with UTC wall-clock times.
SELECT * REPLACE (
    make_timestamp(epoch_us(sold_at)) AS sold_at,
    make_timestamp(epoch_us(processed_at)) AS processed_at
)
FROM fact_sales
