WITH refused AS (
    SELECT
        *,
        list_sort(list_distinct(string_split(expected_cols, ','))) AS expected,
        list_sort(list_distinct(if(header = '', [], string_split(header, ',')))) AS found
    FROM {{landed_files}}
    WHERE is_csv AND header != expected_cols
)
SELECT
    file_name,
    header,
    list_filter(expected, lambda name: NOT list_contains(found, name)) AS missing_columns,
    list_filter(found, lambda name: NOT list_contains(expected, name)) AS unexpected_columns,
    data_lines AS blocked_lines
FROM refused
