SELECT * FROM {{top_products}}
