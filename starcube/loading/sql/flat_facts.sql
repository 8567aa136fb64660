-- Every stored fact with the values of its members, null where one is unknown.
SELECT *
FROM fact_sales
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_type USING (type_id)
LEFT JOIN dim_region USING (region_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_bags USING (bags_id)
LEFT JOIN dim_city USING (city_id)
