SELECT row_number() OVER (ORDER BY ca_net DESC NULLS FIRST, product_id)::INTEGER AS rang, *
FROM {{sales_by_product}}
QUALIFY rang <= 20
