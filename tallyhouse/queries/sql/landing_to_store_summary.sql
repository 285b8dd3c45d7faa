WITH sales AS (
    SELECT *
    FROM {{landed_lines}}
    WHERE error_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY sold_at DESC, source_file, line_no
    ) = 1
)
SELECT * FROM {{store_day_totals}}
