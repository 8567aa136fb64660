-- The staged rows of which every loaded field converts.
SELECT * RENAME (type_encoded AS type_name)
FROM {{converted_rows}}
WHERE COLUMNS(* EXCLUDE (city_name)) IS NOT NULL
