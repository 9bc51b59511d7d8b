SELECT cart_id, user_id, unnest(items, recursive := true) FROM {{current_carts}}
