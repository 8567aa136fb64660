-- What the facts hold, new ids aside, after the staged rows are added to the stored star.
SELECT sale_id AS stored_sale_id, sale_date, type_name, region_name, COLUMNS('plu_code'),
       COLUMNS('_bags'), average_price, total_volume
FROM {{flat_facts}}
UNION ALL BY NAME
FROM {{loaded_values}}
