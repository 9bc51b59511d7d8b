-- Ratios are rounded in whole cents, because DuckDB divides decimals as floats.
SELECT
    * EXCLUDE (gross, net),
    (
        sign(gross - net) * sign(gross)
        * ((20000 * abs(gross - net) + abs(gross)) // nullif(2 * abs(gross), 0))
    )::DECIMAL(5, 0) * 0.01 AS remise_moyenne_pct,
    (sign(net) * ((2 * abs(net) + nb_paniers) // (2 * nb_paniers)))::DECIMAL(12, 0) * 0.01
        AS panier_moyen
FROM (
    SELECT
        category,
        count(DISTINCT product_id)::INTEGER AS nb_produits,
        count(DISTINCT cart_id)::INTEGER AS nb_paniers,
        sum(quantity)::BIGINT AS quantite_vendue,
        sum(line_total)::DECIMAL(14, 2) AS ca_brut,
        sum(line_discounted_total)::DECIMAL(14, 2) AS ca_net,
        (100 * ca_brut)::HUGEINT AS gross,
        (100 * ca_net)::HUGEINT AS net
    FROM {{sales}}
    GROUP BY category
)
