-- silver_cart_items with bronze upserted.
WITH item_batch AS {{current_items}}
SELECT * FROM silver_cart_items ANTI JOIN item_batch USING (cart_id, product_id)
UNION ALL BY NAME
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS transformed_at FROM item_batch
