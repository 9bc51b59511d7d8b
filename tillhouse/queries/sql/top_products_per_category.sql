SELECT
    category, rang, product_id, title,
    ca_net::DECIMAL(22, 2) AS ca_net,
    CASE WHEN whole > 0
        THEN (sign(own) * ((20000 * abs(own) + whole) // (2 * whole)))::DECIMAL(20, 0) * 0.01
    END AS share_pct
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY category ORDER BY ca_net DESC, product_id)::INTEGER AS rang,
        (100 * ca_net)::HUGEINT AS own,
        (100 * sum(ca_net) OVER (PARTITION BY category))::HUGEINT AS whole
    FROM {{sales_by_product}}
    WHERE ca_net IS NOT NULL
)
WHERE rang <= 5
