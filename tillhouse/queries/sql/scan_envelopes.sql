SELECT
    payload_id, record_no, entity, run_id, record_id,
    if(json_type(content) = 'OBJECT', list_unique(json_keys(content)), NULL)::INTEGER AS members,
    content
FROM {{landed_elements}}
