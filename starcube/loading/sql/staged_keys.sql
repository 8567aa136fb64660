-- Five rows per loadable row: each of its natural keys as text, with its stored id if it has one.
SELECT batch_id,
       unnest(['dim_date', 'dim_product', 'dim_type', 'dim_region', 'dim_bags']) AS table_name,
       unnest([sale_date::VARCHAR, concat_ws(',', plu_code_4046, plu_code_4225, plu_code_4770),
               type_name, region_name, concat_ws(',', small_bags, large_bags, xlarge_bags)])
           AS natural_key,
       unnest([date_id, product_id, type_id, region_id, bags_id]) AS stored_id
FROM {{rows_with_ids}}
