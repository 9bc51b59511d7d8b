SELECT * FROM {{extract_volumes}}
