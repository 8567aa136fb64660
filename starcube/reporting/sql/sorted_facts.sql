SELECT * FROM {{located_facts}} ORDER BY region_name, sale_date, sale_id
