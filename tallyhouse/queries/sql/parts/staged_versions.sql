-- Stored facts and staged sales, with `place` 1 for the winner of each transaction.
SELECT
    *,
    row_number() OVER (
        PARTITION BY transaction_id ORDER BY sold_at DESC, is_stored DESC, source_file, line_no
    ) AS place,
    bool_or(is_stored) OVER (PARTITION BY transaction_id) AS id_is_stored
FROM (
    SELECT *, true AS is_stored FROM {{facts}}
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM {{staged_sales}}
)
