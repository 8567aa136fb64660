SELECT * EXCLUDE (row_no) FROM raw_sales
