SELECT s.*
FROM stg_raw_lines s
ANTI JOIN error_quarantine USING (source_file, line_no)
WHERE len(string_split(raw_line, ',')) = 7
