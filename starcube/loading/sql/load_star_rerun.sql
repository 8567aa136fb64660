WITH one_load AS (
    SELECT table_name, count(natural_key) AS row_count, NULL AS total_volume
    FROM unnest(['dim_date', 'dim_product', 'dim_type', 'dim_region', 'dim_bags']) t (table_name)
    LEFT JOIN {{filled_dimensions}} USING (table_name)
    GROUP BY ALL
    UNION ALL SELECT 'fact_sales', count(*), sum(total_volume) FROM {{loadable_rows}}
), runs AS (
    SELECT *, unnest([1, 2, 3]) AS run_no,
           unnest([1, if(table_name = 'fact_sales', 2, 1), 1]) AS times
    FROM one_load
)
SELECT run_no, table_name, row_count * times AS row_count,
       (total_volume * times)::DECIMAL(20, 2) AS total_volume
FROM runs
