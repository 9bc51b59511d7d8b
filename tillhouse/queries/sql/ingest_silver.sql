WITH silver_products AS {{loaded_products}},
silver_carts AS {{loaded_carts}},
silver_cart_items AS {{loaded_items}}
SELECT
    target_table,
    total_rows,
    CASE target_table
        WHEN 'silver_products' THEN (SELECT count(*) FROM {{current_products}})
        WHEN 'silver_carts' THEN (SELECT count(*) FROM {{current_carts}})
        ELSE (SELECT count(*) FROM {{current_items}})
    END AS upserted_rows,
    blocking, rejets, avertissements, verdict
FROM {{silver_verdicts}}
