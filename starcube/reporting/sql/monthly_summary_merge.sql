SELECT region_name, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
       count(*) AS facts, sum(total_volume)::DECIMAL(20, 2) AS total_volume,
       CASE WHEN bool_and(is_staged) THEN 'inserted'
            WHEN bool_or(is_staged) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (
    SELECT region_name, sale_date, total_volume, false AS is_staged FROM {{regional_facts}}
    UNION ALL SELECT region_name, sale_date, total_volume, true FROM {{loadable_rows}}
)
GROUP BY ALL
