WITH names AS (
    SELECT DISTINCT ON (sku) sku AS known_sku, sku_name AS known_name
    FROM fact_sales
    WHERE sku != ''
    ORDER BY sold_at DESC, sku_name
), nameless AS (
    SELECT id, string_split(raw_data, ',') AS parts
    FROM error_quarantine
    WHERE error_reason = 'NULL_SKU_NAME' AND len(parts) = 7
), lines AS (
    SELECT
        id,
        known_name,
        array_to_string(parts[:4] || [if(known_name != '', 'name', '')] || parts[6:], ',')
            AS raw_line,
        7 AS expected
    FROM nameless
    LEFT JOIN names ON known_sku = trim(parts[4], ' ')
)
SELECT
    id, transaction_id, sku, known_name AS sku_name, error_reason AS remaining_reason,
    error_reason IS NULL AS released
FROM {{checked_lines}}
