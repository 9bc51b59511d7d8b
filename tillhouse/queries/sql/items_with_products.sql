SELECT
    cart_id, product_id, user_id, title, category, brand, catalogue_price,
    quantity, unit_price, line_total, line_discounted_total
FROM {{sales}}
