SELECT *, count(*) OVER (PARTITION BY source_file, transaction_id) - 1 AS dropped_lines
FROM {{staged_sales}}
QUALIFY row_number() OVER (
    PARTITION BY source_file, transaction_id ORDER BY sold_at DESC, line_no
) = 1
