SELECT
    coalesce(product_id, record_id) AS product_id,
    coalesce(fed.content, stored.content) AS content,
    if(stored.product_id IS NULL, TIMESTAMP '2025-01-01', loaded_at) AS loaded_at,
    payload_id,
    record_no
FROM bronze_products AS stored
FULL JOIN (FROM {{last_feed_records}} WHERE entity = 'products') AS fed ON record_id = product_id
