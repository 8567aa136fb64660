WITH afterwards AS (
    SELECT sale_date, total_volume, false AS is_new
    FROM fact_sales LEFT JOIN dim_date USING (date_id)
    WHERE year(sale_date) IS DISTINCT FROM 2018
    UNION ALL
    SELECT sale_date, total_volume, true FROM {{loadable_rows}} WHERE year(sale_date) = 2018
)
SELECT year(sale_date)::INT AS sale_year, count(*) AS facts, count(*) FILTER (is_new) AS new_facts,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM afterwards
GROUP BY ALL
