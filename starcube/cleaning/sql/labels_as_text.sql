SELECT row_no, sale_year::VARCHAR AS sale_year, region_name FROM raw_sales
