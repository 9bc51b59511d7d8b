SELECT
    payload_id, record_no, product_id,
    fetched_at AS changed_at,
    lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at, payload_id, record_no)
        AS old_price,
    price AS new_price
FROM {{delivered_products}}
QUALIFY old_price != new_price
