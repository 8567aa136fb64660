SELECT day AS sale_date, numbers[1] AS average_price, whole[2] AS total_volume,
       whole[3] AS plu_code_4046, whole[4] AS plu_code_4225, whole[5] AS plu_code_4770,
       whole[6] AS total_bags, whole[7] AS small_bags, whole[8] AS large_bags,
       whole[9] AS xlarge_bags, sale_year, region_name,
       (dense_rank() OVER (ORDER BY type_name) - 1)::INT AS type_encoded
FROM (SELECT *, [trunc(n)::BIGINT FOR n IN numbers] AS whole FROM {{screened_records}})
WHERE reason IS NULL
