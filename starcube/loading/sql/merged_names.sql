-- The dates, types and regions after a merge, new ids aside.
WITH stored AS (
    SELECT 'dim_date' AS table_name, sale_date::VARCHAR AS natural_key, date_id AS stored_id
    FROM dim_date
    UNION ALL SELECT 'dim_type', type_name, type_id FROM dim_type
    UNION ALL SELECT 'dim_region', region_name, region_id FROM dim_region
), offered AS (
    SELECT DISTINCT unnest(['dim_date', 'dim_type', 'dim_region']) AS table_name,
           unnest([sale_date::VARCHAR, type_encoded, region_name]) AS natural_key
    FROM {{converted_rows}}
)
SELECT table_name, natural_key, stored_id
FROM stored FULL JOIN offered USING (table_name, natural_key)
WHERE natural_key IS NOT NULL
