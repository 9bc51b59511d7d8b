SELECT * FROM {{delivered_elements}} SEMI JOIN {{landed_responses}} USING (payload_id)
