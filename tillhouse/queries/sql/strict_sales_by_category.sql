WITH rejected AS (
    SELECT if(rule_name = 'products_sku_unique', 'sku', target_table) || ':' || entity_key
    FROM {{silver_violations}}
    WHERE severity = 'reject'
),
marked AS (
    SELECT
        *,
        concat('silver_cart_items:', cart_id, '/', product_id) IN (FROM rejected)
        OR concat('silver_carts:', cart_id) IN (FROM rejected)
        OR concat('silver_products:', product_id) IN (FROM rejected)
        OR concat('sku:', sku) IN (FROM rejected) AS left_out
    FROM {{sales}}
)
SELECT
    category,
    count(DISTINCT cart_id) FILTER (NOT left_out)::INTEGER AS nb_paniers,
    coalesce(sum(quantity) FILTER (NOT left_out), 0)::BIGINT AS quantite_vendue,
    coalesce(sum(line_total) FILTER (NOT left_out), 0)::DECIMAL(14, 2) AS ca_brut,
    coalesce(sum(line_discounted_total) FILTER (NOT left_out), 0)::DECIMAL(14, 2) AS ca_net,
    count(*) FILTER (left_out) AS excluded_lines,
    coalesce(sum(line_discounted_total) FILTER (left_out), 0)::DECIMAL(14, 2) AS excluded_net
FROM marked
GROUP BY category
