-- The volume of every city name and month, under the report's headings.
SELECT city_name AS City, sale_month AS "Month", sale_year AS "Year",
       sum(total_volume)::DECIMAL(20, 2) AS TotalVolume
FROM {{calendar_facts}} JOIN dim_city USING (city_id)
GROUP BY ALL
