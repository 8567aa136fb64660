SELECT Region AS region, TotalVolume AS total_volume
FROM {{region_years}}
WHERE "Year" = 2017
ORDER BY TotalVolume DESC NULLS LAST, Region
LIMIT 10
