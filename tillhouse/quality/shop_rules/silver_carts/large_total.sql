-- A very large cart is allowed, but worth a look.
SELECT 'carts_large_total', 'warning', cart_id, concat('total=', total)
FROM silver_carts
WHERE total > 5000
