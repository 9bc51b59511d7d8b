-- Every pair of products that shares a cart, by brute force.
WITH held AS (
    SELECT cart_id, product_id, count(*) OVER (PARTITION BY product_id) AS carts
    FROM silver_cart_items
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS shared_carts,
    a.carts AS carts_a,
    b.carts AS carts_b
FROM held AS a
JOIN held AS b ON b.cart_id = a.cart_id AND b.product_id > a.product_id
GROUP BY ALL
