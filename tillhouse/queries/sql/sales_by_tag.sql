WITH tags AS (
    SELECT DISTINCT product_id, lower(trim(element ->> '$', ' ')) AS tag
    FROM (
        SELECT product_id, unnest(json_extract(doc, '$.tags[*]')) AS element
        FROM {{current_products}}
    )
    WHERE json_type(element) = 'VARCHAR' AND tag != ''
)
SELECT
    tag,
    count(DISTINCT product_id) AS products,
    count(DISTINCT cart_id) AS nb_paniers,
    coalesce(sum(quantity), 0)::BIGINT AS quantite_vendue,
    coalesce(sum(line_discounted_total), 0)::DECIMAL(22, 2) AS ca_net
FROM tags
LEFT JOIN silver_cart_items USING (product_id)
GROUP BY tag
