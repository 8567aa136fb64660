SELECT region_name AS region, sale_date AS date,
       sum(total_volume) OVER (PARTITION BY region_name ORDER BY sale_date)::DECIMAL(20, 2)
           AS cumulative_volume
FROM {{regional_facts}}
ORDER BY ALL
