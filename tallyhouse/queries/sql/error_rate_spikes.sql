WITH days AS (
    SELECT file_date, count(*) AS raw_count, count(error_reason) AS error_count
    FROM {{staged_lines}}
    WHERE file_date IS NOT NULL
    GROUP BY file_date
)
SELECT
    *,
    error_count / raw_count AS error_rate,
    sum(error_count) OVER week / sum(raw_count) OVER week AS baseline_rate,
    coalesce(
        error_count * sum(raw_count) OVER week > 2 * raw_count * sum(error_count) OVER week, false
    ) AS is_spike
FROM days
WINDOW week AS (
    ORDER BY file_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
