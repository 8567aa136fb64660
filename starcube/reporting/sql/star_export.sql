SELECT sale_id, sale_date, type_name, region_name, COLUMNS('plu_code'), COLUMNS('_bags'),
       average_price, total_volume, city_name, year(sale_date)::INT AS sale_year
FROM {{flat_facts}}
