WITH delivered AS {{delivered_products}},
oldest AS (
    SELECT DISTINCT ON (product_id) *
    FROM (FROM silver_products UNION ALL BY NAME FROM delivered)
    ORDER BY fetched_at NULLS FIRST, payload_id, record_no
),
newest AS (
    SELECT DISTINCT ON (product_id) product_id, title, price, stock, source_updated_at
    FROM delivered
    ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
)
SELECT * FROM silver_products ANTI JOIN newest USING (product_id)
UNION ALL
SELECT
    product_id, newest.title, category, brand, sku, newest.price, discount_percentage, rating,
    newest.stock, availability_status, minimum_order_quantity, source_created_at,
    newest.source_updated_at, TIMESTAMPTZ '2025-01-01 00:00:00+00'
FROM oldest
JOIN newest USING (product_id)
