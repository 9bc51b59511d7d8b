SELECT * EXCLUDE (target_table)
FROM {{silver_violations}}
WHERE rule_name IN ('items_product_fk', 'items_cart_fk', 'items_user_matches_cart')
