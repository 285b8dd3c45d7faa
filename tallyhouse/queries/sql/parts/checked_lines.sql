-- Types and validates the relation `lines`, which has `raw_line` and the `expected` field count.
WITH split AS (
    SELECT *, list_transform(string_split(raw_line, ','), lambda x: trim(x, ' ')) AS f FROM lines
), texts AS (
    SELECT
        *,
        len(f) AS field_count,
        f[1] AS transaction_id,
        f[3] AS store_id,
        f[4] AS sku,
        f[5] AS sku_name,
        trim(f[6], ' ' || chr(9)) AS quantity_text,
        trim(f[7], ' ' || chr(9)) AS price_text,
        regexp_extract(
            trim(f[2], ' ' || chr(9)),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?'
                || '(?:Z|([+-])(0\d|1[0-5])(?::?([0-5]\d))?)?)?$',
            ['date', 'clock', 'seconds', 'sign', 'hours', 'minutes']
        ) AS t
    FROM split
), typed AS (
    SELECT
        * EXCLUDE (t),
        CASE WHEN t.date >= '0001' THEN
            try_cast(
                t.date || ' ' || coalesce(nullif(t.clock, ''), '00:00')
                    || coalesce(nullif(left(t.seconds, 10), ''), ':00') AS TIMESTAMP
            ) - to_minutes(
                (('0' || t.hours)::INT * 60 + ('0' || t.minutes)::INT) * if(t.sign = '-', -1, 1)
            )
        END AS sold_at,
        if(regexp_full_match(quantity_text, '[+-]?\d+'), try_cast(quantity_text AS INT), NULL)
            AS quantity,
        regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        if(is_number, try_cast(price_text AS DECIMAL(10, 2)), NULL) AS price
    FROM texts
)
SELECT
    *,
    sold_at::DATE AS business_date,
    CASE
        WHEN field_count != expected
            THEN format('COLUMN_COUNT_MISMATCH({} cols, expected {})', field_count, expected)
        WHEN transaction_id = '' THEN 'NULL_TRANSACTION_ID'
        WHEN sold_at IS NULL THEN 'INVALID_TIMESTAMP'
        WHEN length(sku) > 50 THEN 'SKU_TOO_LONG'
        WHEN sku_name = '' THEN 'NULL_SKU_NAME'
        WHEN coalesce(quantity, 0) < 1 THEN 'INVALID_QUANTITY'
        WHEN price IS NULL OR try_cast(price_text AS DECIMAL(38, 18)) <= 0 THEN 'INVALID_PRICE'
    END AS error_reason
FROM typed
