WITH fed AS {{last_feed_records}},
bronze_products AS (
    SELECT coalesce(record_id, product_id) AS product_id, coalesce(f.content, b.content) AS content
    FROM bronze_products AS b
    FULL JOIN (FROM fed WHERE entity = 'products') AS f ON record_id = product_id
),
bronze_carts AS (
    SELECT coalesce(record_id, cart_id) AS cart_id, coalesce(f.content, b.content) AS content
    FROM bronze_carts AS b
    FULL JOIN (FROM fed WHERE entity = 'carts') AS f ON record_id = cart_id
),
silver_products AS {{loaded_products}},
silver_carts AS {{loaded_carts}},
silver_cart_items AS {{loaded_items}},
found AS {{silver_violations}},
gate AS (SELECT bool_and(verdict = 'passed') FROM {{silver_verdicts}}),
totals (table_name, row_count, control_total) AS (
    SELECT 'bronze_products', count(*), NULL FROM bronze_products
    UNION ALL SELECT 'bronze_carts', count(*), NULL FROM bronze_carts
    UNION ALL SELECT 'silver_products', count(*), sum(price) FROM silver_products
    UNION ALL SELECT 'silver_carts', count(*), sum(discounted_total) FROM silver_carts
    UNION ALL
    SELECT 'silver_cart_items', count(*), sum(line_discounted_total) FROM silver_cart_items
    UNION ALL SELECT 'quality_rejects', count(*), NULL FROM found WHERE severity = 'reject'
    UNION ALL
    SELECT 'quality_check_log', count(*) + (SELECT count(*) FROM found), NULL
    FROM quality_check_log WHERE run_id != 'run-1'
    UNION ALL
    SELECT 'gold_sales_by_category', count(*), sum(ca_net)
    FROM {{sales_by_category}} WHERE (FROM gate)
    UNION ALL
    SELECT 'gold_top_products', count(*), sum(ca_net) FROM {{top_products}} WHERE (FROM gate)
)
SELECT table_name, row_count, control_total::DECIMAL(22, 2) AS control_total FROM totals
