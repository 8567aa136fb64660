SELECT row_number() OVER (ORDER BY row_no, sale_date, region_name, type_name, sale_year)::INT
           AS place_no,
       row_no, sale_date, region_name, type_name, sale_year
FROM {{rows_outside_year}}
QUALIFY place_no <= 5
