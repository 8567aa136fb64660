SELECT sale_year, sale_quarter, sale_month, sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{calendar_facts}}
GROUP BY ALL
