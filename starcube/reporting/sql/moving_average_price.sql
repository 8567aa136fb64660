WITH priced AS (
    FROM {{regional_facts}} JOIN dim_type USING (type_id) WHERE average_price IS NOT NULL
), days AS (
    SELECT region_name, type_name, sale_date, {{mean_price}}::DECIMAL(14, 6) AS day_price
    FROM priced
    GROUP BY ALL
)
SELECT days.*, count(*) AS trailing_facts, {{mean_price}}::DECIMAL(14, 6) AS trailing_price
FROM days JOIN priced USING (region_name, type_name)
WHERE days.sale_date - priced.sale_date BETWEEN 0 AND 27
GROUP BY ALL
