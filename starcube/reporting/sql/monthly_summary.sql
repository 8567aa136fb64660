SELECT region_name, type_name, sale_year, sale_month, count(*) AS facts,
       count(average_price) AS priced_facts, sum(average_price)::DECIMAL(20, 2) AS price_sum,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{regional_facts}} JOIN dim_type USING (type_id)
GROUP BY ALL
