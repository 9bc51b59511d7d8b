SELECT
    *,
    shared_carts / carts_a AS confidence_ab,
    shared_carts / carts_b AS confidence_ba,
    shared_carts * (SELECT count(DISTINCT cart_id) FROM silver_cart_items) / (carts_a * carts_b)
        AS lift
FROM {{product_pairs}}
WHERE shared_carts >= 5
