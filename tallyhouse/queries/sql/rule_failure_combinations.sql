SELECT
    concat_ws(
        '+',
        if(transaction_id = '', 'NULL_TRANSACTION_ID', NULL),
        if(sold_at IS NULL, 'INVALID_TIMESTAMP', NULL),
        if(length(sku) > 50, 'SKU_TOO_LONG', NULL),
        if(sku_name = '', 'NULL_SKU_NAME', NULL),
        if(quantity > 0, NULL, 'INVALID_QUANTITY'),
        if(price >= 0 AND try_cast(price_text AS DECIMAL(38, 18)) > 0, NULL, 'INVALID_PRICE')
    ) AS broken_rules,
    count(*) AS line_count
FROM {{staged_lines}}
WHERE field_count = 7 AND error_reason IS NOT NULL
GROUP BY ALL
