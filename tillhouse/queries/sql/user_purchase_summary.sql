WITH owned AS (
    SELECT header.user_id, product_id, quantity
    FROM silver_cart_items JOIN silver_carts AS header USING (cart_id)
),
favourites AS (
    SELECT DISTINCT ON (user_id) user_id, category AS favourite_category
    FROM owned JOIN silver_products USING (product_id)
    GROUP BY user_id, category
    ORDER BY sum(quantity) DESC, category
),
spend AS (
    SELECT
        user_id,
        count(*) AS nb_paniers,
        (100 * coalesce(sum(discounted_total), 0))::BIGINT AS cents
    FROM silver_carts GROUP BY user_id
)
SELECT
    user_id,
    nb_paniers,
    (cents * 0.01)::DECIMAL(22, 2) AS ca_net,
    (sign(cents) * ((2 * abs(cents) + nb_paniers) // (2 * nb_paniers)) * 0.01)::DECIMAL(12, 2)
        AS panier_moyen,
    (SELECT count(DISTINCT product_id) FROM owned WHERE user_id = spend.user_id) AS nb_produits,
    favourite_category
FROM spend
LEFT JOIN favourites USING (user_id)
