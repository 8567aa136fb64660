SELECT *, lag(total_volume) OVER (PARTITION BY region_name ORDER BY sale_year) AS previous_volume
FROM {{region_years}} years (region_name, sale_year, total_volume)
