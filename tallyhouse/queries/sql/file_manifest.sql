SELECT file_name, file_size, file_date, row_number() OVER (ORDER BY file_name) AS load_order
FROM {{landed_files}}
LEFT JOIN {{file_dates}} USING (file_name)
WHERE is_csv
