(
    WITH records AS (SELECT product_id AS record_key, content FROM bronze_products)
    SELECT 'bronze_products' AS source_table, record_key, reason, fields
    FROM {{typed_products}} WHERE reason IS NOT NULL
)
UNION ALL
(
    WITH records AS (SELECT cart_id AS record_key, content FROM bronze_carts)
    SELECT 'bronze_carts', record_key, reason, fields FROM {{typed_carts}} WHERE reason IS NOT NULL
)
