SELECT *, lead(total_volume) OVER (PARTITION BY region_name ORDER BY sale_year) AS next_volume
FROM {{region_years}} years (region_name, sale_year, total_volume)
