-- The checked data lines of the landed CSV files that have their rule's header.
WITH lines AS (
    SELECT file_name AS source_file, line_no, raw_line, column_count AS expected, decision
    FROM {{data_lines}}
    JOIN {{landed_files}} USING (file_name)
    WHERE is_csv AND header = expected_cols
)
SELECT * REPLACE (upper(sku_name) AS sku_name) FROM {{checked_lines}}
