-- For information only: the gate ignores severities that it doesn't know.
SELECT 'products_never_sold', 'info', product_id, title
FROM silver_products
LEFT ANTI JOIN (SELECT DISTINCT product_id FROM silver_cart_items) USING (product_id)
