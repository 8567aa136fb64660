SELECT * FROM {{dated_facts}} WHERE year(sale_date) = 2018
