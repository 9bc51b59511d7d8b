SELECT * FROM {{loaded_products}}
