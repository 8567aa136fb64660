SELECT batch_id, plu_code_4046, plu_code_4225, plu_code_4770, product_id
FROM {{converted_rows}}
LEFT JOIN (SELECT COLUMNS('plu_code'), min(product_id) AS product_id FROM dim_product GROUP BY ALL)
    USING (plu_code_4046, plu_code_4225, plu_code_4770)
