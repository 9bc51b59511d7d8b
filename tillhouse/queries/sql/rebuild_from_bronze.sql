WITH silver_products AS {{current_products}},
silver_cart_items AS {{current_items}}
SELECT * FROM {{sales_by_category}}
