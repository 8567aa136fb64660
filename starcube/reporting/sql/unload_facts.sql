SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT sale_date, average_price, total_volume, COLUMNS('plu_code'),
           small_bags + large_bags + xlarge_bags AS total_bags, COLUMNS('_bags'),
           year(sale_date) AS sale_year, region_name, type_name AS type_encoded, city_name
    FROM {{flat_facts}}
)
