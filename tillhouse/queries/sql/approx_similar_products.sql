SELECT
    product_a, product_b, shared_carts,
    shared_carts / (carts_a + carts_b - shared_carts) AS similarity
FROM {{product_pairs}}
WHERE least(carts_a, carts_b) >= 10 AND 6 * shared_carts >= carts_a + carts_b
