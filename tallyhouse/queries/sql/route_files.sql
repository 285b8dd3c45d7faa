SELECT file_name, name_pattern, expected_cols, column_count FROM {{landed_files}} WHERE is_csv
