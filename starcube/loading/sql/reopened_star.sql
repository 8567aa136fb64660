SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM fact_sales
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_type', count(*), NULL FROM dim_type
UNION ALL SELECT 'dim_region', count(*), NULL FROM dim_region
UNION ALL SELECT 'dim_bags', count(*), NULL FROM dim_bags
