WITH fed AS {{last_feed_records}},
bronze_products AS (SELECT record_id AS product_id, content FROM fed WHERE entity = 'products'),
bronze_carts AS (SELECT record_id AS cart_id, content FROM fed WHERE entity = 'carts'),
silver_products AS {{current_products}},
silver_carts AS {{current_carts}},
silver_cart_items AS {{current_items}}
SELECT *
FROM {{sales_by_category}}
WHERE (SELECT bool_and(verdict = 'passed') FROM {{silver_verdicts}})
