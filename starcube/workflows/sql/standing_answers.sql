SELECT query_name, coalesce(Region, City) AS place, "Year" AS sale_year, "Quarter" AS sale_quarter,
       "Month" AS sale_month, date AS sale_date,
       coalesce(TotalVolume, total_volume, cumulative_volume) AS volume,
       AvgPrice AS avg_price, AvgPricePrevYear AS prev_price, AvgPriceNextYear AS next_price
FROM (
    SELECT 'volume_by_quarter' AS query_name, * FROM {{volume_by_quarter}}
    UNION ALL BY NAME SELECT 'volume_by_year' AS query_name, * FROM {{volume_by_year}}
    UNION ALL BY NAME SELECT 'dice_city_year' AS query_name, * FROM {{dice_city_year}}
    UNION ALL BY NAME SELECT 'dice_city_month' AS query_name, * FROM {{dice_city_month}}
    UNION ALL BY NAME SELECT 'quarters_of_year' AS query_name, * FROM {{quarters_of_year}}
    UNION ALL BY NAME SELECT 'cities_of_year' AS query_name, * FROM {{cities_of_year}}
    UNION ALL BY NAME SELECT 'city_months_of_year' AS query_name, * FROM {{city_months_of_year}}
    UNION ALL BY NAME SELECT 'volume_by_year_range' AS query_name, * FROM {{volume_by_year_range}}
    UNION ALL BY NAME SELECT 'region_year_slice' AS query_name, * FROM {{region_year_slice}}
    UNION ALL BY NAME SELECT 'top_regions' AS query_name, * FROM {{top_regions}}
    UNION ALL BY NAME SELECT 'cumulative_volume' AS query_name, * FROM {{cumulative_volume}}
    UNION ALL BY NAME SELECT 'price_vs_adjacent_years' AS query_name, *
                      FROM {{price_vs_adjacent_years}}
)
