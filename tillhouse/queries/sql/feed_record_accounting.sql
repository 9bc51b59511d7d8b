WITH elements AS (
    SELECT *, payload_id IN (SELECT payload_id FROM {{landed_responses}}) AS landed
    FROM {{delivered_elements}}
),
fed AS {{last_feed_records}},
bronze_products AS (SELECT record_id AS product_id, content FROM fed WHERE entity = 'products'),
bronze_carts AS (SELECT record_id AS cart_id, content FROM fed WHERE entity = 'carts'),
in_silver AS (
    SELECT 'products' AS entity, product_id AS record_id, true AS taken FROM {{current_products}}
    UNION ALL
    SELECT 'carts', cart_id, true FROM {{current_carts}}
),
fates AS (
    SELECT
        entity,
        run_id,
        CASE
            WHEN NOT landed THEN 'replaced_try'
            WHEN record_id IS NULL THEN 'without_id'
            WHEN row_number() OVER (
                PARTITION BY entity, landed, record_id, run_id ORDER BY page_no DESC, record_no DESC
            ) > 1 THEN 'repeated_in_run'
            WHEN run_id < max(run_id) OVER (PARTITION BY entity, landed, record_id)
                THEN 'superseded'
            WHEN taken THEN 'loaded'
            ELSE 'unloadable'
        END AS fate
    FROM elements
    LEFT JOIN in_silver USING (entity, record_id)
)
SELECT
    entity,
    run_id,
    count(fate) AS delivered,
    count(*) FILTER (fate = 'replaced_try') AS replaced_try,
    count(*) FILTER (fate = 'without_id') AS without_id,
    count(*) FILTER (fate = 'repeated_in_run') AS repeated_in_run,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'unloadable') AS unloadable,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM (SELECT DISTINCT unnest(['products', 'carts']) AS entity, run_id FROM feed_payloads)
LEFT JOIN fates USING (entity, run_id)
GROUP BY ALL
