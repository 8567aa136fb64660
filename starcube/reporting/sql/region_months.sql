-- The volume of every region and month, under the report's headings.
SELECT region_name AS Region, sale_month AS "Month", sale_year AS "Year",
       sum(total_volume)::DECIMAL(20, 2) AS TotalVolume
FROM {{regional_facts}}
GROUP BY ALL
