SELECT
    coalesce(cart_id, record_id) AS cart_id,
    coalesce(fed.content, stored.content) AS content,
    if(stored.cart_id IS NULL, TIMESTAMP '2025-01-01', loaded_at) AS loaded_at,
    fetched_at, payload_id, record_no
FROM bronze_carts AS stored
FULL JOIN (
    SELECT DISTINCT ON (record_id) *
    FROM {{delivered_elements}}
    WHERE entity = 'carts' AND record_id IS NOT NULL
    ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
) AS fed ON record_id = cart_id
