SELECT * EXCLUDE (type_name), (dense_rank() OVER (ORDER BY type_name) - 1)::INT AS type_encoded
FROM {{clean_raw_rows}}
