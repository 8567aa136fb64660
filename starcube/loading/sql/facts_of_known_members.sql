SELECT date_id, product_id, type_id, region_id, bags_id, average_price, total_volume,
       year(sale_date)::INT AS sale_year
FROM {{rows_with_ids}}
WHERE resolved
