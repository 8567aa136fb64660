SELECT *, lag(avg_price) OVER in_time AS previous_price, lead(avg_price) OVER in_time AS next_price
FROM {{yearly_prices}}
WINDOW in_time AS (PARTITION BY region_name ORDER BY sale_year)
QUALIFY avg_price > previous_price AND avg_price > next_price
