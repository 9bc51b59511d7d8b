SELECT
    product_id,
    review_no,
    TRY_CAST(regexp_extract(review ->> 'rating', '^ *([+-]?\d+) *$', 1) AS INTEGER) AS rating,
    TRY_CAST(review ->> 'date' AS TIMESTAMPTZ) AS reviewed_at,
    review ->> 'comment' AS review_text,
    review ->> 'reviewerName' AS reviewer_name
FROM (
    SELECT
        product_id, unnest(nested) AS review, generate_subscripts(nested, 1)::INTEGER AS review_no
    FROM (SELECT product_id, json_extract(doc, '$.reviews[*]') AS nested FROM {{current_products}})
)
WHERE json_type(review) = 'OBJECT'
