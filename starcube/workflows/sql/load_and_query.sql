-- The star after the load hides the stored tables. Its members' values serve as their ids.
WITH afterwards AS MATERIALIZED (
    SELECT sale_date, region_name, average_price, total_volume,
           if(city_id IN (SELECT city_id FROM dim_city), [city_name], NULL) AS city
    FROM {{flat_facts}}
    UNION ALL
    SELECT sale_date, region_name, average_price, total_volume,
           if(city_name <> '', [city_name], NULL)
    FROM {{loadable_rows}}
)
FROM (
    WITH fact_sales AS (
        SELECT sale_date AS date_id, region_name AS region_id, city AS city_id,
               average_price, total_volume
        FROM afterwards
    ),
    dim_date AS (SELECT DISTINCT sale_date AS date_id, sale_date FROM afterwards),
    dim_region AS (SELECT DISTINCT region_name AS region_id, region_name FROM afterwards),
    dim_city AS (SELECT DISTINCT city AS city_id, city[1] AS city_name FROM afterwards)
    FROM {{standing_answers}}
)
