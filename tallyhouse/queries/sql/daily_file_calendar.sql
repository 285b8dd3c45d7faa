WITH dates AS {{file_dates}}, files AS (
    SELECT file_date, status FROM file_ingestion_log JOIN dates USING (file_name)
    UNION
    SELECT file_date, NULL FROM landing_lines JOIN dates USING (file_name)
), calendar AS (
    SELECT unnest(generate_series(DATE '2026-01-01', max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM files
), sales AS (
    SELECT business_date, file_date FROM fact_sales LEFT JOIN dates ON file_name = source_file
)
SELECT
    day AS business_date,
    CASE
        WHEN day IN (SELECT file_date FROM files WHERE status = 'SUCCESS') THEN 'LOADED'
        WHEN day IN (SELECT file_date FROM files WHERE status IS NOT NULL) THEN 'UNFINISHED'
        WHEN day IN (SELECT file_date FROM files) THEN 'LANDED'
        ELSE 'MISSING'
    END AS state,
    count(s.business_date) AS fact_rows,
    count(s.business_date) FILTER (s.file_date IS DISTINCT FROM day) AS other_file_rows
FROM calendar
LEFT JOIN sales s ON s.business_date = day
GROUP BY day
