SELECT * FROM {{located_facts}} WHERE region_name = 'Boston' AND year(sale_date) = 2017
