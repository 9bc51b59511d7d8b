SELECT
    'gold_sales_by_category' AS gold_table, category AS row_key, category,
    NULL::BIGINT AS product_id, quantite_vendue, ca_net, nb_paniers
FROM {{sales_by_category}}
UNION ALL
SELECT 'gold_top_products', rang::VARCHAR, category, product_id, quantite_vendue, ca_net, nb_paniers
FROM {{top_products}}
