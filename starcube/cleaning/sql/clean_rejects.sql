SELECT reason, column_name, row_no, sale_date, type_name, sale_year, region_name
FROM {{screened_raw_rows}}
WHERE reason IS NOT NULL
