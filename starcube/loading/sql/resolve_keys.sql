SELECT batch_id, sale_date, region_name, average_price, total_volume,
       date_id, product_id, type_id, region_id, bags_id, resolved
FROM {{rows_with_ids}}
