-- The volume of every region and year, under the report's headings.
SELECT Region, "Year", sum(TotalVolume)::DECIMAL(20, 2) AS TotalVolume
FROM {{region_months}}
GROUP BY ALL
