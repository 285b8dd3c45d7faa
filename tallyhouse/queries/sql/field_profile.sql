WITH fields AS (
    SELECT
        unnest(range(1, 8))::INT AS field_no,
        unnest(string_split(raw_line, ',')) AS text,
        unnest([false, sold_at IS NULL, false, false, false, quantity IS NULL, NOT is_number])
            AS unreadable
    FROM {{staged_lines}}
    WHERE field_count = 7
), trimmed AS (
    SELECT *, trim(text, ' ') AS value FROM fields
), tops AS (
    SELECT field_no, value AS top_value, count(*) AS top_count
    FROM trimmed
    WHERE value != ''
    GROUP BY field_no, value
    QUALIFY row_number() OVER (PARTITION BY field_no ORDER BY count(*) DESC, value) = 1
)
SELECT
    field_no,
    count(*) AS line_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (value != text) AS padded_count,
    count(DISTINCT nullif(value, '')) AS distinct_count,
    max(length(value))::INT AS max_length,
    count(*) FILTER (unreadable AND value != '') AS unreadable_count,
    any_value(top_value) AS top_value,
    coalesce(any_value(top_count), 0) AS top_count
FROM trimmed
LEFT JOIN tops USING (field_no)
GROUP BY field_no
