WITH cities AS (
    SELECT region_name, sale_year, city_name, sum(total_volume)::DECIMAL(20, 2) AS total_volume
    FROM {{regional_facts}} JOIN dim_city USING (city_id)
    WHERE total_volume IS NOT NULL AND city_name IS NOT NULL
    GROUP BY ALL
)
SELECT region_name, sale_year,
       row_number() OVER (
           PARTITION BY region_name, sale_year ORDER BY total_volume DESC, city_name
       )::INT AS place_no,
       city_name, total_volume
FROM cities
QUALIFY place_no <= 3
