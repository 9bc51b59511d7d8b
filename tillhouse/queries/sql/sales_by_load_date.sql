SELECT
    *,
    sum(ca_net) OVER (
        PARTITION BY category ORDER BY load_date RANGE INTERVAL 6 DAYS PRECEDING
    )::DECIMAL(22, 2) AS net_7_days
FROM (
    SELECT
        category,
        (transformed_at AT TIME ZONE 'Europe/Paris')::DATE AS load_date,
        count(DISTINCT cart_id) AS nb_paniers,
        sum(quantity)::BIGINT AS quantite_vendue,
        coalesce(sum(line_discounted_total), 0)::DECIMAL(22, 2) AS ca_net
    FROM {{sales}}
    WHERE transformed_at IS NOT NULL
    GROUP BY ALL
)
