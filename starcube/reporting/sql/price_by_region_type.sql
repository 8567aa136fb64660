SELECT region_name, type_name, {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM fact_sales JOIN dim_region USING (region_id) JOIN dim_type USING (type_id)
GROUP BY ALL
