SELECT region_name AS region, sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{clean_raw_rows}}
WHERE year(sale_date) = 2017
  AND length(region_name) BETWEEN 1 AND 50
  AND COLUMNS('plu_code|small_bags|large_bags') BETWEEN -2147483648 AND 2147483647
  AND total_volume BETWEEN -99999999 AND 99999999
  AND abs(average_price) < 99999999.995
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 10
