WITH records AS (SELECT product_id AS record_key, content FROM bronze_products),
delivered AS (
    SELECT DISTINCT ON (id) coalesce(product_id, record_key) AS id, reason, fields
    FROM {{typed_products}}
    ORDER BY reason IS NOT NULL, record_key DESC
)
SELECT
    product_id,
    count(*) AS lines,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(line_discounted_total), 0)::DECIMAL(22, 2) AS net,
    if(id IS NULL, 'never_delivered', if(reason IS NULL, 'not_loaded_yet', 'unloadable')) AS cause,
    fields
FROM silver_cart_items
ANTI JOIN silver_products USING (product_id)
LEFT JOIN delivered ON id = product_id
GROUP BY ALL
