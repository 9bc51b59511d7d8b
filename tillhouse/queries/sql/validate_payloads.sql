SELECT payload_id, entity, run_id, status, json_array_length(elements)::INTEGER AS elements
FROM {{responses}}
