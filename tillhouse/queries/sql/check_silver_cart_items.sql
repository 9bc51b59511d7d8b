SELECT * EXCLUDE (target_table) FROM {{silver_violations}} WHERE target_table = 'silver_cart_items'
