WITH first_versions AS (
    SELECT DISTINCT ON (cart_id) cart_id, run_id, items
    FROM {{delivered_carts}}
    SEMI JOIN {{landed_responses}} USING (payload_id)
    ORDER BY run_id, page_no DESC, record_no DESC
)
SELECT
    cart_id, line.product_id, line.run_id, quantity, unit_price,
    listed.run_id AS price_run_id,
    price AS catalogue_price,
    unit_price - price AS price_gap
FROM (SELECT cart_id, run_id, unnest(items, recursive := true) FROM first_versions) AS line
ASOF LEFT JOIN {{product_snapshots}} AS listed
    ON listed.product_id = line.product_id AND line.run_id >= listed.run_id
