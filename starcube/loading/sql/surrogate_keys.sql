SELECT (SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (
           ORDER BY batch_id, sale_date, type_name, region_name, plu_code_4046, plu_code_4225,
                    plu_code_4770, small_bags, large_bags, xlarge_bags, average_price, total_volume
       ) AS sale_id,
       *
FROM {{typed_rows}}
