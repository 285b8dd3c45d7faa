SELECT file_name, file_size FROM {{landed_files}} WHERE is_csv AND NOT is_loaded
