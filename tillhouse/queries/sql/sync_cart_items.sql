SELECT
    cart_id,
    product_id,
    CASE WHEN s.user_id IS NULL THEN 'insert' WHEN b.user_id IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    s.quantity AS old_quantity,
    b.quantity AS new_quantity,
    s.line_discounted_total AS old_net,
    b.line_discounted_total AS new_net
FROM (FROM silver_cart_items SEMI JOIN {{current_carts}} USING (cart_id)) AS s
FULL JOIN {{current_items}} AS b USING (cart_id, product_id)
WHERE s.user_id IS DISTINCT FROM b.user_id
    OR s.quantity != b.quantity
    OR s.unit_price != b.unit_price
    OR s.discount_percentage IS DISTINCT FROM b.discount_percentage
    OR s.line_total IS DISTINCT FROM b.line_total
    OR s.line_discounted_total IS DISTINCT FROM b.line_discounted_total
