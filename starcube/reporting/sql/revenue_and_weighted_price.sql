SELECT region_name, sale_year, sum(f.total_volume)::DECIMAL(20, 2) AS total_volume,
       sum(average_price::DECIMAL(20, 2) * f.total_volume)::DECIMAL(31, 4) AS revenue,
       revenue::DOUBLE / nullif(sum(f.total_volume), 0) AS weighted_price,
       {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM {{regional_facts}} f
WHERE average_price IS NOT NULL AND f.total_volume IS NOT NULL
GROUP BY region_name, sale_year
