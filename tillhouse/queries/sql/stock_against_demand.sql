SELECT
    product_id, category, stock,
    coalesce(units, 0)::BIGINT AS recent_units,
    CASE WHEN stock >= 0
        THEN (((140 * stock::BIGINT + units) // (2 * units))::BIGINT * 0.1)::DECIMAL(12, 1)
    END AS days_of_cover,
    CASE
        WHEN coalesce(stock, -1) < 0 THEN 'unknown'
        WHEN units IS NULL THEN 'idle'
        WHEN stock < units THEN 'short'
        ELSE 'covered'
    END AS state
FROM silver_products
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units
    FROM silver_cart_items
    WHERE quantity > 0 AND transformed_at >
        (SELECT max(transformed_at) FROM silver_cart_items) - INTERVAL 168 HOURS
    GROUP BY product_id
) USING (product_id)
