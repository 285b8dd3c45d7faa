SELECT file_name, header, expected_cols, header = expected_cols AS header_ok
FROM {{landed_files}}
WHERE is_csv AND name_pattern IS NOT NULL
