SELECT * EXCLUDE (target_table)
FROM {{silver_violations}}
WHERE rule_name IN (
    'products_mandatory_not_blank', 'products_domain_valid', 'products_stock_status_coherent'
)
