WITH records AS (SELECT * FROM {{delivered_elements}} WHERE entity = 'products')
SELECT * FROM {{typed_products}} WHERE reason IS NULL
