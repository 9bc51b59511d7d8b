SELECT 'silver_products' AS target_table, * FROM {{product_violations}}
UNION ALL
SELECT 'silver_carts', * FROM {{cart_violations}}
UNION ALL
SELECT 'silver_cart_items', * FROM {{item_violations}}
