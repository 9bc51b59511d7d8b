-- silver_products with bronze upserted.
WITH product_batch AS {{current_products}}
SELECT * FROM silver_products ANTI JOIN product_batch USING (product_id)
UNION ALL
SELECT s.* REPLACE (
    b.title AS title,
    b.price AS price,
    b.stock AS stock,
    b.source_updated_at AS source_updated_at,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS transformed_at
)
FROM silver_products AS s
JOIN product_batch AS b ON b.product_id = s.product_id
UNION ALL
SELECT
    product_id, title, category, brand, sku, price, discount_percentage, rating, stock,
    availability_status, minimum_order_quantity, source_created_at, source_updated_at,
    TIMESTAMPTZ '2025-01-01 00:00:00+00'
FROM product_batch
ANTI JOIN silver_products USING (product_id)
