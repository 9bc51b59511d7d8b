WITH RECURSIVE codes AS (
    SELECT product_id, unnest([
        's' || nullif(upper(trim(sku, ' ')), ''),
        'b' || nullif(upper(trim(doc ->> '$.meta.barcode', ' ')), '')
    ]) AS code
    FROM {{current_products}}
),
reached AS (
    SELECT product_id, product_id AS source FROM codes
    UNION
    SELECT there.product_id, source
    FROM reached
    JOIN codes AS here USING (product_id)
    JOIN codes AS there USING (code)
    WHERE source < there.product_id
)
SELECT product_id, min(source) AS group_id, count(*) OVER (PARTITION BY min(source)) AS group_size
FROM reached
GROUP BY product_id
