SELECT file_name AS source_file, line_no, raw_line
FROM {{data_lines}}
WHERE ends_with(file_name, '.csv')
