SELECT
    'sales_day_' || (business_date - DATE '2025-12-31') || '.csv' AS file_name,
    array_to_string(
        list_transform(
            [
                transaction_id, strftime(sold_at, '%Y-%m-%dT%H:%M:%S'), store_id, sku, sku_name,
                quantity::VARCHAR, price::VARCHAR
            ],
            lambda v: if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', v)
        ),
        ','
    ) AS line
FROM {{facts}}
