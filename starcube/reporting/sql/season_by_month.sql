SELECT sale_month, sum(total_volume)::DECIMAL(20, 2) AS total_volume,
       {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM {{calendar_facts}}
GROUP BY ALL
