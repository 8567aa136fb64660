SELECT * EXCLUDE (staged_at, city_name) FROM {{loadable_rows}}
