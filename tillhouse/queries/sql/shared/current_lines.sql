WITH carts_kept AS {{current_carts}},
records AS (SELECT content FROM carts_kept)
SELECT
    cart_id, line_no, product_id, user_id,
    quantity, unit_price, discount_percentage, line_total, line_discounted_total
FROM carts_kept
JOIN {{typed_lines}} USING (doc)
