-- The loadable rows with the stored id of each of their five members, or null.
SELECT *,
       list_count([date_id, product_id, type_id, region_id, bags_id]) = 5 AS resolved
FROM {{loadable_rows}}
LEFT JOIN (SELECT sale_date, min(date_id) AS date_id FROM dim_date GROUP BY ALL) USING (sale_date)
LEFT JOIN (SELECT type_name, min(type_id) AS type_id FROM dim_type GROUP BY ALL) USING (type_name)
LEFT JOIN (SELECT region_name, min(region_id) AS region_id FROM dim_region GROUP BY ALL)
    USING (region_name)
LEFT JOIN (SELECT COLUMNS('plu_code'), min(product_id) AS product_id FROM dim_product GROUP BY ALL)
    USING (plu_code_4046, plu_code_4225, plu_code_4770)
LEFT JOIN (SELECT COLUMNS('_bags'), min(bags_id) AS bags_id FROM dim_bags GROUP BY ALL)
    USING (small_bags, large_bags, xlarge_bags)
