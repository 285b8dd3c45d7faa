SELECT
    store_id,
    business_date,
    sum(if(is_stored, price * quantity::BIGINT, 0))::DECIMAL(31, 2) AS old_revenue,
    sum(if(place = 1, price * quantity::BIGINT, 0))::DECIMAL(31, 2) AS new_revenue,
    count(*) FILTER (is_stored) AS old_transactions,
    count(*) FILTER (place = 1) AS new_transactions,
    sum(if(is_stored, quantity, 0))::BIGINT AS old_units,
    sum(if(place = 1, quantity, 0))::BIGINT AS new_units
FROM {{staged_versions}}
GROUP BY store_id, business_date
HAVING old_revenue != new_revenue OR old_transactions != new_transactions OR old_units != new_units
