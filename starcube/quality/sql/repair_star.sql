WITH regions AS (
    SELECT region_id,
           if(region_name IS NULL, region_id,
              min(region_id) OVER (PARTITION BY lower(strip_accents(region_name)))) AS kept_region
    FROM dim_region
), members AS (
    SELECT 'dim_date' AS table_name, date_id AS row_id FROM dim_date
    UNION ALL SELECT 'dim_type', type_id FROM dim_type
    UNION ALL SELECT 'dim_region', region_id FROM regions WHERE region_id = kept_region
    UNION ALL SELECT 'dim_product', product_id FROM dim_product
    UNION ALL SELECT 'dim_bags', bags_id FROM dim_bags
    UNION ALL SELECT 'dim_city', city_id FROM dim_city
), moved AS (
    SELECT fact_sales.* REPLACE (coalesce(kept_region, region_id) AS region_id),
           coalesce(kept_region <> fact_sales.region_id, false) AS is_moved
    FROM fact_sales LEFT JOIN regions USING (region_id)
), uses AS (
    SELECT sale_id, 'dim_' || name[:-4] AS table_name, row_id
    FROM moved
    UNPIVOT (row_id FOR name IN (date_id, type_id, region_id, product_id, bags_id, city_id))
), dangling AS (
    SELECT DISTINCT sale_id FROM uses ANTI JOIN members USING (table_name, row_id)
), sound AS (
    SELECT *, min(sale_id) OVER (PARTITION BY date_id, type_id, region_id, product_id, bags_id,
                                              city_id, average_price, total_volume) AS first_id
    FROM moved ANTI JOIN dangling USING (sale_id)
)
SELECT 'dim_region' AS table_name, region_id AS row_id, 'merged' AS action, kept_region AS kept_id
FROM regions WHERE region_id > kept_region
UNION ALL SELECT 'fact_sales', sale_id, 'dangling', NULL FROM dangling
UNION ALL SELECT 'fact_sales', sale_id, 'copy', first_id FROM sound WHERE sale_id > first_id
UNION ALL SELECT 'fact_sales', sale_id, 'moved', region_id FROM sound
          WHERE sale_id = first_id AND is_moved
UNION ALL SELECT table_name, row_id, 'unused', NULL FROM members
          ANTI JOIN (FROM uses WHERE sale_id IN (SELECT first_id FROM sound))
          USING (table_name, row_id)
