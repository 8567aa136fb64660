SELECT city_id, sale_date AS last_date,
       lead(sale_date) OVER (PARTITION BY city_id ORDER BY sale_date) AS next_date,
       (next_date - sale_date - 1)::INT AS silent_days, city_name
FROM (
    SELECT DISTINCT city_id, city_name, sale_date
    FROM {{calendar_facts}} JOIN dim_city USING (city_id)
)
QUALIFY next_date - sale_date > 7
