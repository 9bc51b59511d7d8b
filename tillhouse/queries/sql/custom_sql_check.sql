SELECT
    'items_minimum_order' AS rule_name,
    'reject' AS severity,
    format('{}/{}', cart_id, product_id) AS entity_key,
    format('quantity={}, minimum={}', quantity, minimum_order_quantity) AS details,
    'quarantine' AS effect
FROM silver_cart_items JOIN silver_products USING (product_id)
WHERE quantity < minimum_order_quantity
UNION ALL
SELECT 'carts_large_total', 'warning', cart_id::VARCHAR, 'total=' || total, 'warn'
FROM silver_carts WHERE total > 5000
UNION ALL
SELECT 'products_never_sold', 'info', product_id::VARCHAR, title, 'none'
FROM silver_products ANTI JOIN silver_cart_items USING (product_id)
