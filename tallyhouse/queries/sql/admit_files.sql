SELECT file_name, name_pattern, column_count, decision FROM {{landed_files}}
