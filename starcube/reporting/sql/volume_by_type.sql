SELECT type_name, sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM fact_sales JOIN dim_type USING (type_id)
GROUP BY ALL
