SELECT region_name, type_name, sale_year, sale_quarter, sale_month, count(*) AS facts,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume,
       {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM {{regional_facts}} JOIN dim_type USING (type_id)
GROUP BY CUBE (region_name, type_name), ROLLUP (sale_year, sale_quarter, sale_month)
HAVING count(*) > 0
