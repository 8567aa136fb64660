-- One row for every non-null dimension id of every fact.
SELECT replace(id_column, '_id', '') AS dimension, member_id
FROM fact_sales
UNPIVOT (member_id FOR id_column IN (date_id, type_id, region_id, city_id, product_id, bags_id))
