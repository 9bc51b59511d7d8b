-- silver_carts with bronze upserted.
WITH cart_batch AS {{current_carts}}
SELECT * FROM silver_carts ANTI JOIN cart_batch USING (cart_id)
UNION ALL
SELECT
    cart_id, user_id, total, discounted_total, total_products, total_quantity,
    TIMESTAMPTZ '2025-01-01 00:00:00+00'
FROM cart_batch
