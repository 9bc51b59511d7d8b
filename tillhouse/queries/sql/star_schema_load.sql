-- Without the surrogate keys, whose values are free.
SELECT
    cart_id, product_id, user_id,
    coalesce(strftime(line.transformed_at AT TIME ZONE 'UTC', '%Y%m%d')::INTEGER, -1) AS date_key,
    category IS NOT NULL AS known_product,
    category, quantity, line_discounted_total
FROM silver_cart_items AS line
LEFT JOIN silver_products USING (product_id)
