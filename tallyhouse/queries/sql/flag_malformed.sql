SELECT source_file, line_no, raw_line AS raw_data, error_reason
FROM {{staged_lines}}
WHERE field_count != 7
