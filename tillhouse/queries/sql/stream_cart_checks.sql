-- Each record is a stage of its own. The rules on whole tables and on the catalogue don't apply.
WITH carts AS (
    SELECT struct_pack(payload_id, record_no, run_id) AS stage, * FROM {{delivered_carts}}
),
stages AS (SELECT stage FROM carts),
items AS (SELECT stage, cart_id, user_id, unnest(items, recursive := true) FROM carts),
products AS (SELECT stage, product_id FROM items)
SELECT unnest(stage), * EXCLUDE (stage)
FROM (FROM {{cart_violations}} UNION ALL FROM {{item_violations}})
