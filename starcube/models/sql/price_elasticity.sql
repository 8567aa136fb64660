SELECT region_name, type_name, count(*) AS facts,
       CASE WHEN count(DISTINCT average_price) > 1
            THEN regr_slope(ln(total_volume), ln(average_price)) END AS elasticity,
       CASE WHEN count(DISTINCT average_price) > 1
            THEN regr_intercept(ln(total_volume), ln(average_price)) END AS intercept
FROM fact_sales JOIN dim_region USING (region_id) JOIN dim_type USING (type_id)
WHERE average_price > 0 AND total_volume > 0
GROUP BY ALL
