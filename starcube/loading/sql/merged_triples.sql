-- The product and bag triples after a merge, new ids aside.
WITH stored (table_name, stored_id, value_1, value_2, value_3) AS (
    SELECT 'dim_product', * FROM dim_product UNION ALL SELECT 'dim_bags', * FROM dim_bags
), offered (table_name, value_1, value_2, value_3) AS (
    SELECT 'dim_product', COLUMNS('plu_code') FROM {{converted_rows}}
    UNION SELECT 'dim_bags', COLUMNS('_bags') FROM {{converted_rows}}
)
SELECT table_name, value_1, value_2, value_3, stored_id
FROM stored FULL JOIN offered USING (table_name, value_1, value_2, value_3)
WHERE value_1 + value_2 + value_3 IS NOT NULL
