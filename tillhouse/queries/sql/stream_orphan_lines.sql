SELECT payload_id, record_no, product_id, cart_id, quantity, fetched_at
FROM (
    SELECT payload_id, record_no, cart_id, fetched_at, unnest(items, recursive := true)
    FROM {{delivered_carts}}
) AS line
ANTI JOIN {{delivered_products}} AS product
    ON product.product_id = line.product_id
    AND product.fetched_at >= line.fetched_at - INTERVAL 26 HOURS
    AND product.fetched_at <= line.fetched_at + INTERVAL 2 HOURS
