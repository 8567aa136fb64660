SELECT * FROM {{dated_facts}} WHERE year(sale_date) BETWEEN 2016 AND 2018
