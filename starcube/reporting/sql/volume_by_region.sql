SELECT region_name, sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{regional_facts}}
GROUP BY ALL
