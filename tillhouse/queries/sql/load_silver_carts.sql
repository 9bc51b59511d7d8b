SELECT * FROM {{loaded_carts}}
