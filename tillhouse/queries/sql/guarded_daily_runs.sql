WITH volumes AS {{extract_volumes}},
runs AS (
    SELECT
        run_id,
        any_value(verdict) FILTER (entity = 'products') AS products_verdict,
        any_value(verdict) FILTER (entity = 'carts') AS carts_verdict
    FROM volumes
    GROUP BY run_id
),
stages AS (
    SELECT run_id AS stage FROM runs WHERE products_verdict = 'passed' AND carts_verdict = 'passed'
),
admitted AS (
    FROM {{landed_elements}}
    SEMI JOIN (FROM volumes WHERE verdict = 'passed') USING (entity, run_id)
    WHERE record_id IS NOT NULL
),
-- Silver first sees a record in the next run that is not refused, if bronze still holds it then.
upserted AS (
    SELECT entity, stage AS run_id, content
    FROM admitted ASOF JOIN stages ON admitted.run_id <= stage
    QUALIFY row_number() OVER (
        PARTITION BY entity, stage, record_id
        ORDER BY admitted.run_id DESC, page_no DESC, record_no DESC
    ) = 1
),
decided AS {{verdicts_by_stage}},
gates AS (
    SELECT stage, bool_and(verdict = 'passed') AS passed, max(net) AS net, max(top_net) AS top_net
    FROM decided
    GROUP BY stage
),
first_seen AS (SELECT entity, min(run_id) AS since FROM admitted GROUP BY entity, record_id)
SELECT
    runs.*,
    CASE own.passed WHEN true THEN 'published' WHEN false THEN 'gate_failed' ELSE 'refused' END
        AS outcome,
    (SELECT count(*) FROM first_seen WHERE entity = 'products' AND since <= run_id)
        AS bronze_product_rows,
    (SELECT count(*) FROM first_seen WHERE entity = 'carts' AND since <= run_id)
        AS bronze_cart_rows,
    coalesce(sized.total_rows, 0) AS silver_item_rows,
    served.stage AS served_run_id,
    served.net AS served_ca_net,
    served.top_net AS served_top_net
FROM runs
LEFT JOIN gates AS own ON own.stage = run_id
ASOF LEFT JOIN (FROM decided WHERE target_table = 'silver_cart_items') AS sized
    ON run_id >= sized.stage
ASOF LEFT JOIN (FROM gates WHERE passed) AS served ON run_id >= served.stage
