SELECT file_id, line_no, row_no, sale_date, numbers[1] AS average_price, numbers[2] AS total_volume,
       numbers[3] AS plu_code_4046, numbers[4] AS plu_code_4225, numbers[5] AS plu_code_4770,
       numbers[6] AS total_bags, numbers[7] AS small_bags, numbers[8] AS large_bags,
       numbers[9] AS xlarge_bags, type_name, sale_year, region_name,
       (list_count(texts || [row_text]) - list_count(numbers[:9] || [sale_year, row_no]))::INT
           AS bad_fields
FROM {{bound_records}}
WHERE NOT malformed
