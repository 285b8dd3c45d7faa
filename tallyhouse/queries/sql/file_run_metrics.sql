SELECT * FROM {{staged_file_counts}}
