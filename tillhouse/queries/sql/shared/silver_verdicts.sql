WITH stages AS (SELECT 0 AS stage),
products AS (SELECT 0 AS stage, * FROM silver_products),
carts AS (SELECT 0 AS stage, * FROM silver_carts),
items AS (SELECT 0 AS stage, * FROM silver_cart_items)
SELECT * EXCLUDE (stage) FROM {{verdicts}}
