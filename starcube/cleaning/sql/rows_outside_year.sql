SELECT * FROM raw_sales WHERE sale_year IS DISTINCT FROM 2015
