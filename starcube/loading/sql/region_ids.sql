SELECT batch_id, region_name, region_id
FROM staged_sales
LEFT JOIN (SELECT region_name, min(region_id) AS region_id FROM dim_region GROUP BY ALL)
    USING (region_name)
