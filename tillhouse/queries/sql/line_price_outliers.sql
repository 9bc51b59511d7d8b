SELECT
    cart_id, product_id, unit_price,
    median(unit_price::DECIMAL(11, 3)) OVER same_product AS median_price,
    count(*) OVER same_product AS product_lines
FROM silver_cart_items
WHERE unit_price > 0
WINDOW same_product AS (PARTITION BY product_id)
QUALIFY product_lines >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
