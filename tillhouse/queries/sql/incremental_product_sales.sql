SELECT
    product_id,
    count(*) FILTER (NOT after) AS old_lines,
    coalesce(sum(quantity) FILTER (NOT after), 0)::BIGINT AS old_units,
    coalesce(sum(line_discounted_total) FILTER (NOT after), 0)::DECIMAL(22, 2) AS old_net,
    count(*) FILTER (after) AS new_lines,
    sum(quantity) FILTER (after)::BIGINT AS new_units,
    coalesce(sum(line_discounted_total) FILTER (after), 0)::DECIMAL(22, 2) AS new_net
FROM (
    SELECT false AS after, * FROM silver_cart_items
    UNION ALL
    SELECT true, * FROM {{loaded_items}}
)
GROUP BY product_id
HAVING old_lines != new_lines OR old_units != new_units OR old_net != new_net
