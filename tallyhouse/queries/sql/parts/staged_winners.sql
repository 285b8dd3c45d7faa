-- The winning staged line of each transaction, without regard to stored facts.
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS line_count
FROM {{staged_sales}}
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY sold_at DESC, source_file, line_no
) = 1
