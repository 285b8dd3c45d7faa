SELECT source_file, line_no, error_reason FROM {{staged_lines}}
