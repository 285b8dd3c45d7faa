SELECT
    file_name,
    CASE decision WHEN 'LOAD' THEN 'SUCCESS' WHEN 'BAD_HEADER' THEN 'FAILED' ELSE decision END
        AS first_outcome,
    if(decision = 'LOAD', data_lines, 0) AS first_rows,
    if(decision = 'LOAD', 'SKIPPED', first_outcome) AS second_outcome,
    0::BIGINT AS second_rows,
    coalesce(fact_rows, 0) AS fact_rows
FROM {{landed_files}}
LEFT JOIN {{loaded_files}} USING (file_name)
WHERE is_csv
