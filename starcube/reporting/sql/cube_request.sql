SELECT type_name, sale_year, sale_quarter, sum(total_volume)::DECIMAL(20, 2) AS total_volume,
       {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM {{regional_facts}} JOIN dim_type USING (type_id)
WHERE region_name IN ('Boston', 'California') AND sale_date BETWEEN '2016-11-15' AND '2018-02-15'
GROUP BY ALL
