SELECT region_name, year(sale_date)::INT AS sale_year, count(*) AS facts,
       count(DISTINCT [plu_code_4046, plu_code_4225, plu_code_4770]) AS products,
       count(DISTINCT [small_bags, large_bags, xlarge_bags]) AS bags,
       sum(total_volume)::DECIMAL(20, 2) AS total_volume
FROM {{loadable_rows}}
GROUP BY ALL
