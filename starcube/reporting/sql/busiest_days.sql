SELECT sale_date, sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{calendar_facts}}
GROUP BY ALL
ORDER BY 2 DESC NULLS LAST, sale_date
LIMIT 10
