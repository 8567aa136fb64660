SELECT batch_id, date_id, product_id, type_id, region_id, bags_id, average_price, total_volume
FROM {{rows_with_ids}}
WHERE resolved
