SELECT *, lag(avg_price) OVER in_time AS previous_price, lead(avg_price) OVER in_time AS next_price
FROM (
    SELECT region_name, sale_year, sale_quarter, {{mean_price}}::DECIMAL(14, 6) AS avg_price
    FROM {{regional_facts}}
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY region_name ORDER BY sale_year, sale_quarter)
