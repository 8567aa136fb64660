SELECT * EXCLUDE (staged_at, city_name),
       concat_ws(',',
                 if(average_price IS NULL, 'average_price', NULL),
                 if(large_bags IS NULL, 'large_bags', NULL),
                 if(plu_code_4046 IS NULL, 'plu_code_4046', NULL),
                 if(plu_code_4225 IS NULL, 'plu_code_4225', NULL),
                 if(plu_code_4770 IS NULL, 'plu_code_4770', NULL),
                 if(region_name IS NULL, 'region_name', NULL),
                 if(sale_date IS NULL, 'sale_date', NULL),
                 if(small_bags IS NULL, 'small_bags', NULL),
                 if(total_volume IS NULL, 'total_volume', NULL),
                 if(type_encoded IS NULL, 'type_encoded', NULL),
                 if(xlarge_bags IS NULL, 'xlarge_bags', NULL)) AS bad_columns
FROM {{converted_rows}}
