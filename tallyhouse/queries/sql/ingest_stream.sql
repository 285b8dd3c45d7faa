WITH errors AS (
    SELECT source_file AS file_name, count(error_reason) AS rejected
    FROM {{landed_lines}}
    GROUP BY source_file
)
SELECT
    file_name AS source_file,
    data_lines AS raw_count,
    coalesce(rejected, 0) AS error_count,
    coalesce(fact_rows, 0) AS fact_rows,
    coalesce(revenue, 0)::DECIMAL(31, 2) AS revenue
FROM {{landed_files}}
LEFT JOIN errors USING (file_name)
LEFT JOIN {{loaded_files}} USING (file_name)
WHERE decision = 'LOAD'
