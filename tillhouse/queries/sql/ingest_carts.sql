SELECT
    coalesce(cart_id, record_id) AS cart_id,
    coalesce(fed.content, stored.content) AS content,
    if(stored.cart_id IS NULL, TIMESTAMP '2025-01-01', loaded_at) AS loaded_at,
    payload_id,
    record_no
FROM bronze_carts AS stored
FULL JOIN (FROM {{last_feed_records}} WHERE entity = 'carts') AS fed ON record_id = cart_id
