WITH priced AS (
    FROM {{regional_facts}} JOIN dim_type USING (type_id) WHERE average_price IS NOT NULL
), quartiles AS (
    SELECT region_name, type_name, sale_year,
           list_sort(list(average_price))[(count(*) + 3) // 4] AS lower_quartile,
           list_sort(list(average_price))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced
    GROUP BY ALL
)
SELECT sale_id, region_name, type_name, sale_year, average_price, lower_quartile, upper_quartile
FROM priced JOIN quartiles USING (region_name, type_name, sale_year)
WHERE greatest(lower_quartile - average_price, average_price - upper_quartile)
      > 3 * (upper_quartile - lower_quartile)
