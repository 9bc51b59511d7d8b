-- The loadable bronze products, one per id.
WITH records AS (SELECT product_id AS record_key, content FROM bronze_products)
SELECT *
FROM {{typed_products}}
WHERE reason IS NULL
QUALIFY record_key = max(record_key) OVER (PARTITION BY product_id)
