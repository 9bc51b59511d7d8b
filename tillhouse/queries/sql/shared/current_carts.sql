-- The loadable bronze carts, one per id.
WITH records AS (SELECT cart_id AS record_key, content FROM bronze_carts)
SELECT *
FROM {{typed_carts}}
WHERE reason IS NULL
QUALIFY record_key = max(record_key) OVER (PARTITION BY cart_id)
