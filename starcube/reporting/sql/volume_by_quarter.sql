SELECT sale_year AS "Year", sale_quarter AS "Quarter",
       sum(total_volume)::DECIMAL(20, 2) AS TotalVolume
FROM {{calendar_facts}}
GROUP BY ALL
