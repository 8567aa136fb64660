SELECT region_name, sale_year, sum(plu_code_4046)::BIGINT AS volume_4046,
       sum(plu_code_4225)::BIGINT AS volume_4225, sum(plu_code_4770)::BIGINT AS volume_4770,
       CASE greatest(volume_4046, volume_4225, volume_4770)
            WHEN volume_4046 THEN '4046'
            WHEN volume_4225 THEN '4225'
            ELSE '4770' END AS leading_code
FROM {{regional_facts}} JOIN dim_product USING (product_id)
GROUP BY region_name, sale_year
