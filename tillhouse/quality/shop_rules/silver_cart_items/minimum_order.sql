-- A line must hold at least its product's minimum order quantity.
SELECT
    'items_minimum_order',
    'reject',
    concat(line.cart_id, '/', line.product_id),
    concat('quantity=', line.quantity, ', minimum=', product.minimum_order_quantity)
FROM silver_cart_items AS line
JOIN silver_products AS product ON product.product_id = line.product_id
WHERE line.quantity < product.minimum_order_quantity
