SELECT
    cart_id,
    user_id,
    min(cart_id) OVER alike AS original_cart_id,
    count(*) OVER alike AS group_size,
    discounted_total
FROM silver_carts
JOIN (
    SELECT cart_id, list([product_id, quantity] ORDER BY product_id) AS content
    FROM silver_cart_items GROUP BY cart_id
) USING (cart_id)
WINDOW alike AS (PARTITION BY user_id, content)
QUALIFY cart_id != original_cart_id
