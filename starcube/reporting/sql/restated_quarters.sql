WITH added AS (
    SELECT region_name, year(sale_date)::INT AS sale_year, quarter(sale_date)::INT AS sale_quarter,
           batch_id, sum(total_volume)::DECIMAL(20, 2) AS added_volume
    FROM {{loadable_rows}}
    GROUP BY ALL
)
SELECT *, sum(added_volume) OVER (same_quarter ORDER BY batch_id)::DECIMAL(20, 2) AS volume_so_far,
       batch_id = max(batch_id) OVER same_quarter AS is_final
FROM added
WINDOW same_quarter AS (PARTITION BY region_name, sale_year, sale_quarter)
