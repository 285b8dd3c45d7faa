WITH versions AS (
    SELECT
        *,
        place > min(place) OVER (PARTITION BY transaction_id, is_stored, source_file) AS repeats,
        max(sold_at) OVER (
            PARTITION BY transaction_id ORDER BY is_stored DESC, source_file
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS earlier_time
    FROM {{staged_versions}}
)
SELECT
    source_file,
    line_no,
    CASE
        WHEN place IS NULL THEN 'QUARANTINED'
        WHEN repeats THEN 'DUPLICATE'
        WHEN earlier_time IS NULL THEN 'INSERTED'
        WHEN sold_at > earlier_time THEN 'UPDATED'
        ELSE 'IGNORED'
    END AS disposition,
    coalesce(place = 1, false) AS is_final
FROM stg_raw_lines
LEFT JOIN versions USING (source_file, line_no)
