SELECT * FROM {{loaded_items}}
