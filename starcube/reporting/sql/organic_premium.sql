WITH types AS (
    SELECT region_name, sale_year, sale_month, type_name, sum(total_volume) AS volume,
           {{mean_price}}::DECIMAL(14, 6) AS price
    FROM {{regional_facts}} JOIN dim_type USING (type_id)
    WHERE average_price IS NOT NULL AND total_volume IS NOT NULL
    GROUP BY ALL
)
SELECT region_name, sale_year, sale_month, c.price AS conventional_price, o.price AS organic_price,
       (o.price - c.price)::DECIMAL(15, 6) AS premium,
       coalesce(o.volume, 0)::DOUBLE / nullif(coalesce(o.volume, 0) + coalesce(c.volume, 0), 0)
           AS organic_share
FROM (FROM types WHERE type_name = '0') c
FULL JOIN (FROM types WHERE type_name = '1') o USING (region_name, sale_year, sale_month)
