-- The volume of every city name and year, under the report's headings.
SELECT City, "Year", sum(TotalVolume)::DECIMAL(20, 2) AS TotalVolume
FROM {{city_months}}
GROUP BY ALL
