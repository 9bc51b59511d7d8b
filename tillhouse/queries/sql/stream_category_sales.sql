WITH newest AS (
    SELECT DISTINCT ON (cart_id) cart_id, items
    FROM {{delivered_carts}}
    ORDER BY fetched_at DESC, payload_id DESC, record_no DESC
)
SELECT
    category,
    count(DISTINCT cart_id) AS nb_paniers,
    sum(quantity)::BIGINT AS quantite_vendue,
    coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS ca_brut,
    coalesce(sum(line_discounted_total), 0)::DECIMAL(22, 2) AS ca_net
FROM (SELECT cart_id, unnest(items, recursive := true) FROM newest)
JOIN silver_products USING (product_id)
GROUP BY category
