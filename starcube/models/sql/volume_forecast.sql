-- With three full years, the yearly slope is half the mean change from the first to the last.
WITH months AS (
    SELECT DISTINCT region_name, unnest(range(1, 13))::INT AS sale_month
    FROM {{regional_facts}}
    WHERE total_volume IS NOT NULL AND sale_year BETWEEN 2016 AND 2018
), sums AS (
    SELECT region_name, sale_month,
           coalesce(sum(total_volume) FILTER (sale_year BETWEEN 2016 AND 2018), 0)::DOUBLE
               AS history,
           coalesce(sum(total_volume) FILTER (sale_year = 2018), 0)
               - coalesce(sum(total_volume) FILTER (sale_year = 2016), 0) AS change,
           coalesce(sum(total_volume) FILTER (sale_year = 2019), 0)::DECIMAL(20, 2) AS actual_volume
    FROM months LEFT JOIN {{regional_facts}} USING (region_name, sale_month)
    GROUP BY ALL
), fits AS (
    SELECT *, history / 3 + sum(change) OVER (PARTITION BY region_name)::DOUBLE / 12 AS fitted
    FROM sums
)
SELECT region_name, sale_month, if(fitted < 1, 0, fitted) AS forecast_volume, actual_volume
FROM fits
