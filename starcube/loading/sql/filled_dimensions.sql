SELECT DISTINCT table_name, natural_key FROM {{staged_keys}}
