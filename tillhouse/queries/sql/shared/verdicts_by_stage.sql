-- For each of the `stages`: the verdicts and net revenue once the `upserted` records are loaded.
WITH product_loads AS (
    WITH records AS (FROM upserted WHERE entity = 'products')
    FROM {{typed_products}} JOIN stages ON run_id <= stage WHERE reason IS NULL
),
cart_loads AS (
    WITH records AS (FROM upserted WHERE entity = 'carts')
    FROM {{typed_carts}} JOIN stages ON run_id <= stage WHERE reason IS NULL
),
products AS (
    SELECT oldest.* REPLACE (
        newest.title AS title,
        newest.price AS price,
        newest.stock AS stock,
        newest.source_updated_at AS source_updated_at
    )
    FROM (SELECT DISTINCT ON (stage, product_id) * FROM product_loads ORDER BY run_id) AS oldest
    JOIN (SELECT DISTINCT ON (stage, product_id) * FROM product_loads ORDER BY run_id DESC)
        AS newest ON newest.stage = oldest.stage AND newest.product_id = oldest.product_id
),
carts AS (SELECT DISTINCT ON (stage, cart_id) * FROM cart_loads ORDER BY run_id DESC),
items AS (
    SELECT DISTINCT ON (stage, cart_id, product_id) *
    FROM (SELECT stage, run_id, cart_id, user_id, unnest(items, recursive := true) FROM cart_loads)
    ORDER BY run_id DESC
),
sold AS (
    SELECT
        stage,
        sum(line_discounted_total) AS amount,
        row_number() OVER (PARTITION BY stage ORDER BY amount DESC NULLS FIRST, product_id) AS rang
    FROM items SEMI JOIN products USING (stage, product_id)
    GROUP BY stage, product_id
),
revenue AS (
    SELECT
        stage,
        sum(amount)::DECIMAL(22, 2) AS net,
        (sum(amount) FILTER (rang <= 20))::DECIMAL(22, 2) AS top_net
    FROM sold
    GROUP BY stage
)
SELECT * FROM {{verdicts}} LEFT JOIN revenue USING (stage)
