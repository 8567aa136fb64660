-- The mean price of every region and year.
SELECT region_name, sale_year, {{mean_price}}::DECIMAL(14, 6) AS avg_price
FROM {{regional_facts}}
GROUP BY ALL
