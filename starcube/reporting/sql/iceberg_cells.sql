WITH cells AS (
    SELECT region_name, city_name, sale_date, count(*) AS facts,
           sum(total_volume)::DECIMAL(20, 2) AS total_volume
    FROM {{regional_facts}} JOIN dim_city USING (city_id)
    WHERE total_volume IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM cells QUALIFY total_volume * count(*) OVER () >= 10 * sum(total_volume) OVER ()
