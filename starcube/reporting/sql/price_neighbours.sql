SELECT sale_id, region_name, type_name, sale_date, average_price,
       lag(average_price) OVER in_time AS previous_price,
       lead(average_price) OVER in_time AS next_price,
       (sale_date - lag(sale_date) OVER in_time)::INT AS days_since_previous
FROM {{regional_facts}} JOIN dim_type USING (type_id)
WINDOW in_time AS (PARTITION BY region_name, type_name ORDER BY sale_date, sale_id)
