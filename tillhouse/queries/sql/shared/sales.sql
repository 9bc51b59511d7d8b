SELECT line.*, title, category, brand, sku, price AS catalogue_price
FROM silver_cart_items AS line
JOIN silver_products AS product ON product.product_id = line.product_id
