SELECT * EXCLUDE (target_table)
FROM {{silver_violations}}
WHERE rule_name IN ('products_not_empty', 'products_sku_unique', 'products_brand_completeness')
