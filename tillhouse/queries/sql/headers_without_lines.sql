SELECT cart_id, user_id, total, discounted_total, total_quantity
FROM silver_carts
ANTI JOIN silver_cart_items USING (cart_id)
WHERE total != 0 OR total_quantity != 0
