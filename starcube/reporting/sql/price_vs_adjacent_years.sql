SELECT region_name AS Region, 2017 AS "Year",
       max(avg_price) FILTER (sale_year = 2017) AS AvgPrice,
       max(avg_price) FILTER (sale_year = 2016) AS AvgPricePrevYear,
       max(avg_price) FILTER (sale_year = 2018) AS AvgPriceNextYear
FROM {{yearly_prices}}
GROUP BY region_name
HAVING bool_or(sale_year = 2017)
