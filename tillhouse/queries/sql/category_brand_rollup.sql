SELECT
    CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'all' END
        AS grain,
    category,
    brand,
    count(DISTINCT product_id) AS nb_produits,
    count(DISTINCT cart_id) AS nb_paniers,
    count(DISTINCT user_id) AS nb_users,
    sum(quantity)::BIGINT AS quantite_vendue,
    sum(line_total)::DECIMAL(22, 2) AS ca_brut,
    sum(line_discounted_total)::DECIMAL(22, 2) AS ca_net
FROM {{sales}}
GROUP BY ROLLUP (category, brand)
HAVING count(*) > 0
