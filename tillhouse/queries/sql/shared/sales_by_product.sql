SELECT
    product_id, title, category, brand,
    sum(quantity)::BIGINT AS quantite_vendue,
    sum(line_discounted_total)::DECIMAL(14, 2) AS ca_net,
    count(DISTINCT cart_id)::INTEGER AS nb_paniers
FROM {{sales}}
GROUP BY ALL
