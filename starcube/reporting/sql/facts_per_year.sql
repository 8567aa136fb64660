SELECT sale_year, count(*) AS facts, count(average_price) AS priced_facts
FROM {{calendar_facts}}
GROUP BY ALL
