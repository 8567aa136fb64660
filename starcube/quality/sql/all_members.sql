-- The members of all dimensions. A triple with a null in it gives a null natural key.
SELECT 'date' AS dimension, date_id AS member_id, sale_date::VARCHAR AS natural_key FROM dim_date
UNION ALL SELECT 'type', * FROM dim_type
UNION ALL SELECT 'region', * FROM dim_region
UNION ALL SELECT 'city', * FROM dim_city
UNION ALL SELECT 'product', product_id,
                 plu_code_4046 || ',' || plu_code_4225 || ',' || plu_code_4770
          FROM dim_product
UNION ALL SELECT 'bags', bags_id, small_bags || ',' || large_bags || ',' || xlarge_bags
          FROM dim_bags
