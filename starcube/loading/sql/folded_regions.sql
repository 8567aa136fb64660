-- The member that each staged spelling of a region belongs to, new ids aside.
WITH spellings AS (
    SELECT region_name, lower(strip_accents(region_name)) AS folded, count(*) AS staged_rows,
           min(batch_id) AS first_batch
    FROM staged_sales
    WHERE length(region_name) BETWEEN 1 AND 50
    GROUP BY ALL
), stored AS (
    SELECT lower(strip_accents(region_name)) AS folded, min(region_id) AS stored_id,
           arg_min(region_name, region_id) AS stored_name
    FROM dim_region
    GROUP BY ALL
)
SELECT region_name, staged_rows,
       coalesce(stored_name, first(region_name) OVER (
           PARTITION BY folded ORDER BY first_batch, region_name)) AS member_name,
       stored_id
FROM spellings LEFT JOIN stored USING (folded)
