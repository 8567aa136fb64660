SELECT DISTINCT COLUMNS('plu_code')
FROM {{product_ids}}
WHERE product_id IS NULL AND COLUMNS('plu_code') IS NOT NULL
