WITH records AS (SELECT * FROM {{delivered_elements}} WHERE entity = 'carts')
SELECT * FROM {{typed_carts}} WHERE reason IS NULL
