SELECT DISTINCT type_name FROM raw_sales
