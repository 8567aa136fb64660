SELECT region_name, sale_year,
       sum(total_volume) FILTER (sale_quarter = 1)::DECIMAL(20, 2) AS q1_volume,
       sum(total_volume) FILTER (sale_quarter = 2)::DECIMAL(20, 2) AS q2_volume,
       sum(total_volume) FILTER (sale_quarter = 3)::DECIMAL(20, 2) AS q3_volume,
       sum(total_volume) FILTER (sale_quarter = 4)::DECIMAL(20, 2) AS q4_volume,
       sum(total_volume)::DECIMAL(20, 2) AS year_volume
FROM {{regional_facts}}
GROUP BY ALL
